"""Operators that turn a raw corpus into training data for language models.

| Module | Description |
| --- | --- |
| `quality` | Assesses document quality with fixed rules and a calibrated n-gram classifier |
| `line_dedup` | Deduplicates lines across the corpus by exact match or small edit distance |
| `near_dedup` | Clusters near-duplicate documents by weighted word shingles |
| `pseudonyms` | Replaces PII with keyed, format-preserving pseudonyms |
| `secret_scan` | Detects credentials with patterns and a character-level CNN |
| `url_rules` | Allows or blocks URLs using site rules and mined token rules |
| `chat` | Renders and parses conversations with typed content parts |
| `byte_bpe` | Encodes and decodes byte-level BPE |
| `bm25` | Finds each document's nearest lexical neighbour across the corpus |
| `packing` | Packs lexically related documents into training sequences |
| `vector_search` | Searches embeddings using one small-world graph per shard |

`queries` runs each operator on a directory of tables. Nothing outside this package imports it.
"""
