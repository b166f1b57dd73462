"""Multinomial logistic regression over sets of terms. Uses feature hashing, so rare terms are never dropped."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintrel.operators.learning.passes import MAX_ITERATIONS, warn_if_not_converged
from quintrel.runtime.sizing import num_partitions_for_fit
from quintrel.runtime.workspace import materialize_with_aggregates

NUM_HASH_FEATURES = 2**14


@dataclass(frozen=True)
class TermClassifier:
    """A fitted pipeline and its `(term, index)` training vocabulary. The first stage holds the class labels."""

    stages: PipelineModel
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        slots: int = NUM_HASH_FEATURES,
        reg_param: float = 1e-3,
        tolerance: float = 1e-3,
        max_iterations: int = MAX_ITERATIONS,
    ) -> "TermClassifier":
        """Fit on `(terms, label, weight)` until the loss improves by less than `tolerance` times its initial value."""
        train_df, stats = materialize_with_aggregates(
            examples, terms=F.sum(F.size("terms"))
        )
        train_df = train_df.coalesce(
            num_partitions_for_fit(examples.sparkSession, stats["terms"] or 0)
        )
        indexer = StringIndexer(
            inputCol="label", outputCol="_class", stringOrderType="alphabetAsc"
        ).fit(train_df)
        hasher = HashingTF(
            inputCol="terms", outputCol="_present", numFeatures=slots, binary=True
        )
        encoders = [
            indexer,
            hasher,
            Normalizer(inputCol="_present", outputCol="features"),
        ]
        regression = LogisticRegression(
            family="multinomial",
            labelCol="_class",
            weightCol="weight",
            regParam=reg_param,
        )
        model = (
            regression.setTol(tolerance)
            .setMaxIter(max_iterations)
            .fit(PipelineModel(encoders).transform(train_df))
        )
        warn_if_not_converged(
            "the logistic regression", model.summary.totalIterations, max_iterations
        )

        distinct_terms = (
            train_df.select(F.explode("terms").alias("term"))
            .distinct()
            .withColumn("terms", F.array("term"))
        )
        vocabulary = hasher.transform(distinct_terms).select(
            "term", F.unwrap_udt("_present")["indices"][0].alias("index")
        )
        return cls(PipelineModel([*encoders, model]), vocabulary)

    def save(self, path: str) -> None:
        self.stages.save(f"{path}/stages")
        self.vocabulary.write.parquet(f"{path}/vocabulary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TermClassifier":
        return cls(
            PipelineModel.load(f"{path}/stages"),
            spark.read.parquet(f"{path}/vocabulary"),
        )

    def rank(self, df: DataFrame) -> DataFrame:
        """Replace `terms` with `guesses`, an array of `(confidence, label)` for all classes, most likely first."""
        indexer, *scoring_stages = self.stages.stages
        predictions = F.arrays_zip(
            vector_to_array("probability").alias("confidence"),
            F.lit(indexer.labels).alias("label"),
        )
        ranked = F.sort_array(predictions, asc=False).alias("guesses")
        return (
            PipelineModel(scoring_stages)
            .transform(df)
            .select(*df.drop("terms").columns, ranked)
        )
