"""All numbers, dates and addresses in this module are synthetic test data."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quintrel.llm.pseudonyms import FeistelCipher, pseudonymise
from quintrel.llm.queries import (
    PSEUDONYM_KEY_CONF,
    pseudonymised_documents,
    get_session_cipher,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS
from tests.support import (
    assert_same_rows,
    load_rows,
    get_query_plan,
    to_tuples,
    sample_folder,
)

CIPHER = FeistelCipher("test key")
# Each inner list holds different formats of the same value.
PII_VALUES = {
    "card": [
        ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
        ["3782 822463 10005"],
    ],
    "phone": [
        ["+1 (212) 555-0100", "212-555-0100", "212.555.0100"],
        ["+44 20 7946 0958"],
    ],
    "iban": [
        ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
        ["DE89 3704 0044 0532 0130 00"],
    ],
    "ssn": [["078-05-1120"], ["899-99-9999"]],
    "ip": [["192.0.2.1"], ["255.255.255.255"]],
    "email": [
        ["jo.doe+1@mail.example.com", "Jo.Doe+1@Mail.Example.COM"],
        ["zoë@example.org"],
    ],
    "date": [
        ["2020-02-29", "2020/02/29", "29.02.2020", "02/29/2020"],
        ["1900-01-01"],
        ["2099-12-31"],
    ],
}
NON_PII_VALUES = [
    "4111111111111112",
    "GB83WEST12345698765432 AB12 ONLY CAPS HERE",
    "0.4111111111111111",
    "id4111111111111111",
    "666-05-1120 000-05-1120 078-00-1120",
    "256.1.1.1 and 1.2.3.4.5 and version 2.0.",
    "2021-02-29 31.04.2020 13/13/2020",
    "+12 apples @ 3 each, a@b",
    "31 April 2020, Feb 30, 2020, in May 2020, May I, 2020, 0/1/2020, 13-13-2020",
    "face::add std::map at 12:30:45 2001:db8:1:2:3:4::5:6 00:1a:2b:3c:4d:5e:6f:70 "
    + ":".join(["abcd"] * 9),
    "1" * 5000,
    "a." * 20_000 + "@",
]


def passes_luhn(number):
    digits = [int(char) for char in number[::-1] if char.isdigit()]
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def normalize_value(pii_type, value):
    if pii_type == "date":
        date_formats = {
            "9999-": "%Y-%m-%d",
            "9999/": "%Y/%m/%d",
            "99.99": "%d.%m.%Y",
            "99/99": "%m/%d/%Y",
        }
        return datetime.strptime(value, date_formats[format_mask(value)[:5]])
    return (
        ipaddress.ip_address(value)
        if pii_type == "ip"
        else value if pii_type == "email" else re.sub(r"\D", "", value)[-10:]
    )


def format_mask(value):
    return re.sub(r"[^\W\d]", "a", re.sub(r"\d", "9", value))


def test_pseudonyms_are_format_preserving_consistent_and_reversible(table):
    cases = [
        (pii_type, group[0], value)
        for pii_type, groups in PII_VALUES.items()
        for group in groups
        for value in group
    ]
    docs_df = table(
        [
            (doc_id, f"See {value}, or ({value}).")
            for doc_id, (*_, value) in enumerate(cases)
        ],
        DOCUMENTS_SCHEMA,
    )
    pseudonymised_df = pseudonymise(docs_df, CIPHER)
    mappings = set()
    for doc_id, text, replacements in to_tuples(pseudonymised_df):
        (pii_type, group, value), pseudonym = cases[doc_id], replacements[0][1]
        assert (
            replacements == ((pii_type, pseudonym),) * 2
            and text == f"See {pseudonym}, or ({pseudonym})."
            and pseudonym != value.lower()
        )
        assert pii_type == "ip" or format_mask(pseudonym) == format_mask(value)
        assert pii_type != "card" or passes_luhn(pseudonym)
        mappings.add((group, normalize_value(pii_type, pseudonym)))
    assert (
        len(mappings)
        == len(dict(mappings))
        == len({pseudonym for _, pseudonym in mappings})
    )

    restored_df = pseudonymise(
        pseudonymised_df, FeistelCipher(CIPHER.key, inverse=True)
    )
    assert_same_rows(
        restored_df.select("doc_id", F.lower("text")),
        docs_df.select("doc_id", F.lower("text")),
    )
    assert (
        pseudonymise(docs_df, FeistelCipher("another key"))
        .intersect(pseudonymised_df)
        .isEmpty()
    )
    assert "Python" not in get_query_plan(
        pseudonymised_df
    ) and "Exchange" not in get_query_plan(pseudonymised_df)


def test_equivalent_date_and_ipv6_formats_share_a_pseudonym(table):
    dates = {
        "1984-03-07": "%Y-%m-%d",
        "07-03-1984": "%d-%m-%Y",
        "3/7/1984": "%m/%d/%Y",
        "7 March 1984": "%d %B %Y",
        "07 Mar 1984": "%d %b %Y",
        "March 7, 1984": "%B %d, %Y",
        "Mar 7, 1984": "%b %d, %Y",
    }
    addresses = ["2001:db8::7", "2001:0DB8:0:0:0:0:0:7", "2001:db8:0::0:7", "fe80::1"]

    def parse_distinct_values(df):
        values = df.first()["text"].split("; ")
        parsed_dates = set(map(datetime.strptime, values, dates.values()))
        return [
            *parsed_dates,
            *dict.fromkeys(map(ipaddress.IPv6Address, values[len(dates) :])),
        ]

    docs_df = table([(1, "; ".join([*dates, *addresses]))], DOCUMENTS_SCHEMA)
    pseudonymised_df = pseudonymise(docs_df, CIPHER)
    originals = parse_distinct_values(docs_df)
    pseudonyms = parse_distinct_values(pseudonymised_df)
    assert len(originals) == len(pseudonyms) == 3 and not set(originals) & set(
        pseudonyms
    )
    assert (
        parse_distinct_values(
            pseudonymise(pseudonymised_df, FeistelCipher(CIPHER.key, inverse=True))
        )
        == originals
    )


def test_feistel_cipher_permutes_entire_domain(spark):
    numerals_df = spark.range(3 * 7 * 10).selectExpr(
        "array(id % 3, id DIV 3 % 7, id DIV 21) AS numerals"
    )
    permuted_df = numerals_df.select(
        CIPHER("any", F.col("numerals"), F.lit([3, 7, 10]))
    )
    assert_same_rows(permuted_df, numerals_df)
    assert (
        sum(
            original == permuted
            for original, permuted in zip(
                to_tuples(numerals_df), to_tuples(permuted_df)
            )
        )
        < 10
    )


def test_distinct_dates_in_one_document_map_to_distinct_valid_dates(table):
    dates = [
        (date(1900, 1, 1) + timedelta(73 * step)).isoformat() for step in range(1000)
    ]
    ((_, text, _),) = to_tuples(
        pseudonymise(table([(1, " ".join(dates))], DOCUMENTS_SCHEMA), CIPHER)
    )
    pseudonyms = set(map(date.fromisoformat, text.split()))
    assert (
        len(pseudonyms) == 1000
        and 1900 <= min(pseudonyms).year
        and max(pseudonyms).year <= 2099
    )


def test_rows_without_pii_are_unchanged(table):
    rows = [
        (doc_id, text, "x")
        for doc_id, text in enumerate(NON_PII_VALUES + EDGE_CASE_TEXTS)
    ] + [(None, "twice", None)] * 2
    assert_same_rows(
        pseudonymise(table(rows, f"{DOCUMENTS_SCHEMA}, row string"), CIPHER),
        [(*row, ()) for row in rows],
    )


def test_replaces_all_pii_in_sample_data(spark):
    folder = sample_folder("sf0.01")
    total_replacements = 0
    texts = {row["doc_id"]: row["text"] for row in load_rows(folder, "documents")}
    for doc_id, text, replacement_count, *counts_by_type in to_tuples(
        pseudonymised_documents(spark, folder)
    ):
        pii_values = re.findall(
            r"[\w.]+@\w+\.example\.com|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+",
            texts[doc_id],
            re.I,
        )
        pii_values += filter(passes_luhn, re.findall(r"\b\d{16}\b", texts[doc_id]))
        assert replacement_count == sum(counts_by_type) == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert pii_values or text == texts[doc_id]
        total_replacements += replacement_count
    assert total_replacements > 20


def test_session_cipher_reads_key_from_conf_and_warns_if_unset(spark):
    key = spark.conf.get(PSEUDONYM_KEY_CONF)
    assert get_session_cipher(spark).key == key
    spark.conf.unset(PSEUDONYM_KEY_CONF)
    with pytest.warns(UserWarning, match="anyone can undo"):
        get_session_cipher(spark)
    spark.conf.set(PSEUDONYM_KEY_CONF, key)
