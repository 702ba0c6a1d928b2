"""Tests for the queries on the sample tables against reference SQL, third-party libraries and held-out labels."""

import hashlib
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from riskloom.llm import queries, sql
from riskloom.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from tests.helpers import assert_tables_equal, connect_duckdb, to_sorted_tuples


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicate_groups, sql.EXACT_DUPLICATE_GROUPS),
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
        (queries.top_collocations, sql.TOP_COLLOCATIONS),
        (queries.infilling_round_trip, sql.INFILLING_DIGESTS),
    ],
    ids=["exact", "near", "passages", "collocations", "infilling"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    assert_tables_equal(
        query(spark, sample), connect_duckdb(sample).sql(statement).to_arrow_table()
    )


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_meet_held_out_accuracy_for_both_classes(
    spark, data_root, query, label
):
    sample_dir = str(data_root / "sf0.1")
    predictions = (
        query(spark, sample_dir)
        .where("held_out")
        .join(queries.table(spark, sample_dir, "labels"), "doc_id")
        .toPandas()
    )
    is_correct = predictions.predicted == predictions[label]
    # About 5% of toxic documents contain no word that indicates toxicity.
    assert (
        is_correct.mean() > 0.98
        and is_correct.groupby(predictions[label]).mean().min() > 0.85
    )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_training(spark, data_root, data_dir, query):
    original = query(spark, str(data_root / "sf0.001")).toArrow()
    held_out_ids = original.filter(original["held_out"])["doc_id"].to_pylist()
    labels = (
        pq.read_table(data_root / "sf0.001" / "labels.parquet")
        .to_pandas()
        .set_index("doc_id")
    )
    labels[labels.index.isin(held_out_ids)] ^= 1
    pq.write_table(pa.table(labels.reset_index()), f"{data_dir}/labels.parquet")
    documents = pq.read_table(
        data_root / "sf0.001" / "documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(documents, f"{data_dir}/documents.parquet")
    assert_tables_equal(query(spark, data_dir), original)


def test_token_digests_match_tiktoken(spark, sample):
    ranks = read_ranks(queries.resolve_tokenizer_path(queries.RANK_FILE))
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in (
        connect_duckdb(sample)
        .sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
        .fetchall()
    ):
        token_ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert to_sorted_tuples(queries.byte_pair_round_trip(spark, sample)) == expected


def test_flags_exactly_the_documents_containing_benchmark_text(spark, sample):
    reference_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text) ORDER BY doc_id"
    flagged_df = queries.benchmark_contamination(spark, sample).where("contaminated")
    assert (
        to_sorted_tuples(flagged_df, "doc_id")
        == connect_duckdb(sample).sql(reference_sql).fetchall()
        != []
    )


def test_detects_all_licenses_and_counts_tokens_for_all_documents(spark, sample):
    reference_sql = "SELECT doc_id FROM documents WHERE regexp_matches(text, '[Ll]icensed? |License|rights') ORDER BY doc_id"
    licensed_df = queries.document_licenses(spark, sample).where("has_license")
    assert (
        to_sorted_tuples(licensed_df, "doc_id")
        == connect_duckdb(sample).sql(reference_sql).fetchall()
        != []
    )
    token_counts_df = queries.word_piece_counts(spark, sample).where(
        "n_tokens >= n_words AND n_words > n_unknown"
    )
    assert token_counts_df.count() == queries.table(spark, sample, "documents").count()


def test_page_verdicts_use_url_list_then_fall_back_to_document_labels(
    spark, data_root, data_dir
):
    pages = pq.read_table(
        data_root / "sf0.1" / "pages.parquet", columns=["page_id", "url"]
    )
    # Add a synthetic site whose labelled documents are all toxic.
    toxic_page_ids = range(10**6, 10**6 + 40)
    toxic_pages = pa.table(
        [
            toxic_page_ids,
            [
                f"http://abuse.example.org/en/{page_id}.html"
                for page_id in toxic_page_ids
            ],
        ],
        schema=pages.schema,
    )
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet")
    toxic_labels = pa.table(
        {"doc_id": toxic_page_ids[:20], "quality": [1] * 20, "toxic": [1] * 20},
        labels.schema,
    )
    pq.write_table(pa.concat_tables([pages, toxic_pages]), f"{data_dir}/pages.parquet")
    pq.write_table(
        pa.concat_tables([labels, toxic_labels]), f"{data_dir}/labels.parquet"
    )

    expected = []
    for page_id, url in (
        connect_duckdb(data_dir).sql("FROM pages ORDER BY page_id").fetchall()
    ):
        _, host, path, *_ = urlsplit(url)
        entry = max(
            (entry for entry in queries.URL_LIST if f".{entry}" in f".{host}{path}"),
            key=len,
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                entry,
                queries.URL_LIST.get(
                    entry, "block" if page_id in toxic_page_ids else "allow"
                ),
            )
        )
    assert (
        to_sorted_tuples(
            queries.page_verdicts(spark, data_dir),
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
        )
        == expected
    )
