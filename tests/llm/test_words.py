import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from tallymart.llm import frames
from tallymart.llm.words import map_text_batches, iter_batch_slices, split_words
from tests.helpers import rows, setting
from tests.llm.corpora import words_of


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\v\f\rab\0é  😀"), max_size=8))
def test_batch_word_split_matches_per_text_split(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    decoded = [word.decode() for word in words.vocabulary.take(words.ids).to_pylist()]
    actual = [
        decoded[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [words_of(text) for text in texts]


def test_batch_slices_do_not_split_texts():
    texts = pa.array(["aaa", "bb", "c" * 50, "", "dd"])
    assert list(iter_batch_slices(texts, 5)) == [slice(0, 2), slice(2, 3), slice(3, 5)]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.range(1).select(expr("string(X'61FF62') AS text"))
    upper_col = map_text_batches(
        lambda texts: pa.array(map(str.upper, texts.to_pylist())), "string"
    )
    assert rows(corrupt_df.select(upper_col)) == [("A�B",)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    docs_df = spark.range(2000).toDF("doc_id")
    candidates_df, unmatched_df = frames.split_by_bloom_filter(
        docs_df, docs_df.filter("doc_id < 100").selectExpr("int(doc_id)")
    )
    assert rows(candidates_df) == [(doc_id,) for doc_id in range(100)]
    assert unmatched_df.count() == 1900


def test_filter_by_ids_is_exact_when_bloom_filter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(frames, "SIEVE_WORDS", 4)
    docs_df = spark.range(2000).select(
        lit("x").alias("text"), col("id").alias("doc_id")
    )
    selected_df = docs_df.filter("doc_id % 20 = 0")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert frames.split_by_bloom_filter(docs_df, selected_df)[0].count() > 500
        assert rows(frames.filter_by_ids(docs_df, selected_df)) == rows(selected_df)
