"""Compare the deduplication and quality rule queries with DuckDB on generated and synthetic edge-case documents."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketlens.llm import queries, queries_sql
from tests.compare import assert_matches_sql
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, generate_words

REFERENCE_SQL = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_CLASSES,
    queries.repeated_spans: queries_sql.TEXTS_WITHOUT_REPEATS,
    queries.rule_verdicts: queries_sql.RULE_VERDICTS,
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    """Write duplicated edge cases, a near-duplicate chain whose ends do not overlap, and rule-violating texts."""
    rng = random.Random(1)
    words = generate_words(rng, 400)
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    list_texts = [
        "\n".join(f"{prefix}{generate_text(rng, 6)}{suffix}" for _ in range(9))
        for prefix, suffix in (("• ", ""), ("", "…\r"))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *list_texts,
        chain[0].upper(),
        "é" * 40,
        "x" + "é" * 30,
        "1 2 3\n" * 20,
    ]
    folder = tmp_path_factory.mktemp("awkward")
    ids = rng.sample(range(-50, 50), len(texts))
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), folder / "documents.parquet"
    )
    return str(folder)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, side_by_side, data_dir, awkward_dir, query):
    def check(folder: str) -> None:
        assert_matches_sql(query(spark, folder), REFERENCE_SQL[query], folder)

    side_by_side(check, [data_dir, awkward_dir])
