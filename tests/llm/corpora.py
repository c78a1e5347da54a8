"""Small synthetic corpora and shared helpers for the LLM tests."""

import hashlib
import random
import re

import duckdb
import pyarrow.parquet as pq

from reeltally.definitions import get_sql_definition
from tests.support import multiset, make_df, rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Syllables for three synthetic languages. The last one uses Cyrillic script.
SYLLABLES = {
    "ka": ["ka", "ki", "to", "ru", "mi", "na"],
    "sch": ["sch", "ei", "ung", "pf", "wäl", "zb"],
    "zhi": ["жи", "да", "ло", "пр", "ё", "ст"],
}


def prose(seed, words=60, lang="ka"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=4)) for _ in range(words))


def split_words(text):
    return WORD.findall(text or "")


def digest(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def document(doc_id, text, lang="ka", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark, records):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    # Coalesce so the optimizer does not evaluate these rows locally before constant folding.
    return make_df(spark, schema, records).coalesce(4)


def make_documents(spark, texts):
    """Build a documents DataFrame, using each text's index as its doc_id."""
    return documents(spark, [document(*pair) for pair in enumerate(texts)])


def read_stored_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_definition(spark, data_dir, job):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.sql(get_sql_definition(job))
    result_df = job(spark, data_dir)
    assert result_df.columns == expected.columns
    assert rows(result_df) == multiset(*expected.fetchall())


LONG_TEXT = "\n".join(prose(line, 20) for line in range(2_000))

EDGE_CASE_DOCUMENTS = [
    document(1, None),
    document(2, ""),
    document(3, " \t\n\x0b\x0c\r"),
    document(4, LONG_TEXT),
    document(5, prose("twice")),
    document(5, prose("twice")),
    document(6, prose("one id"), source="books"),
    document(6, prose("two texts", lang="sch"), "sch", "books"),
    document(None, prose("no id", lang="sch"), "sch"),
    document(None, prose("twice")),
    document(7, prose("no labels"), None, None),
    document(-(2**63), "\x00 é é \U0001f39e   ÀB"),
    document(2**63 - 1, "x" * 50_000),
]
