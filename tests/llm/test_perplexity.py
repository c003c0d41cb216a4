import random
from collections import Counter, defaultdict
from math import ceil, exp, log

import numpy as np
import pytest

from tallymart.llm import perplexity, queries
from tallymart.llm.kneser_ney import (
    SmoothedNgrams,
    iter_count_tables,
    counts_of_counts,
    ngram_ids,
    aggregate_ngrams,
    unigram_probabilities,
)
from tallymart.llm.ngram_blocks import (
    FIRST_WORD,
    build_ngram_blocks,
    compress_int64,
    unpacked,
)
from tallymart.llm.perplexity import train_language_model, with_perplexity
from tallymart.sources.tables import create_local_df
from tests.helpers import rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    generate_text,
    read_sample_rows,
)


class ReferenceKneserNeyModel:
    """Dict-based textbook implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int, vocab_size: int):
        self.order, self.tokens = order, vocab_size
        self.after, self.discounts = defaultdict(dict), {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            self.discounts[length] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimated_discounts = [
                    k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)
                ]
                if min(estimated_discounts) > 0:
                    self.discounts[length] = [0, *estimated_discounts]
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str) -> list[tuple]:
        padded = [None] * (self.order - 1) + text.split() + [None]
        return list(zip(*(padded[start:] for start in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / self.tokens
        lower_order_prob = self.probability(ngram[1:])
        next_word_counts = self.after[ngram[:-1]]
        if not next_word_counts:
            return lower_order_prob
        word_discounts = {
            word: self.discounts[len(ngram)][min(count, 3)]
            for word, count in next_word_counts.items()
        }
        discounted_count = next_word_counts.get(ngram[-1], 0) - word_discounts.get(
            ngram[-1], 0
        )
        return (
            discounted_count + sum(word_discounts.values()) * lower_order_prob
        ) / sum(next_word_counts.values())

    def perplexity(self, text: str) -> float:
        return exp(
            -np.mean([log(self.probability(ngram)) for ngram in self.grams(text)])
        )


def generate_skewed_texts(seed: int, num_texts: int) -> list[str]:
    rng = random.Random(seed)
    words = [f"w{rank}" for rank in range(150)]
    weights = [1 / (1 + rank) for rank in range(150)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(1, 60)))
        for _ in range(num_texts)
    ]


def compute_perplexities(
    spark, train_texts: list[str], texts: list[str]
) -> list[float]:
    model = train_language_model(make_documents_df(spark, train_texts))
    scored_df = with_perplexity(make_documents_df(spark, texts), model)
    return [value for _, value in rows(scored_df, "doc_id", "perplexity")]


def test_int64_compression_round_trip():
    for values in ([], [0], [2**64 - 1, 5, 2**40]):
        assert (
            unpacked(compress_int64(np.array(values, np.uint64)), np.uint64).tolist()
            == values
        )


def test_probabilities_sum_to_one_for_every_context():
    tokens = np.random.default_rng(1).integers(1, 6, 80)
    vocab = np.arange(8, dtype=np.uint64)
    trigrams, bigrams = iter_count_tables(
        aggregate_ngrams(vocab, ngram_ids(tokens, np.array([0, 30, 80]), 3))[0]
    )
    continuation_counts = np.bincount(bigrams.ids[-1], minlength=8)
    unigrams = unigram_probabilities(
        continuation_counts,
        counts_of_counts(continuation_counts),
        continuation_counts.sum(),
        8,
    )
    smoothed = SmoothedNgrams([bigrams, trigrams], np.array([[0, 0.7, 1.1, 1.6]] * 2))
    query_ngrams, _ = aggregate_ngrams(vocab, np.indices((8, 8, 8)).reshape(3, -1))
    probabilities = (
        smoothed.lifts(query_ngrams, unigrams) * unigrams[query_ngrams.ids[-1]]
    )
    np.testing.assert_allclose(probabilities.reshape(-1, 8).sum(axis=1), 1)


def test_oov_scores_depend_only_on_character_classes(spark):
    train_texts = ["the old grey hen The Old Hen 1 2"]
    cat_score, dog_score, *other_scores = compute_perplexities(
        spark, train_texts, ["cat", "dog", "the", "Cat", "12", "dog##"]
    )
    assert (
        cat_score == dog_score
        and other_scores[0]
        < cat_score
        < other_scores[1]
        < other_scores[2]
        < other_scores[3]
    )


def test_large_vocabulary_keeps_separate_counts_per_word(spark):
    train_texts = [
        generate_text(seed, 100) for seed in range(700)
    ] + generate_skewed_texts(1, 100)
    vocab = sorted(set(" ".join(train_texts).split()))
    assert len(vocab) > 1 << 16
    texts = [train_texts[0], train_texts[-1], " ".join(vocab[-100:])]
    *actual, oov_score = compute_perplexities(
        spark, train_texts, [*texts, generate_text(1000, 100)]
    )
    reference_model = ReferenceKneserNeyModel(train_texts, 3, FIRST_WORD + len(vocab))
    assert actual == pytest.approx(
        [reference_model.perplexity(text) for text in texts], rel=1e-5
    )
    assert actual[0] < actual[2] < oov_score


def test_oov_word_is_scored_as_zero_count_token_with_spelling_penalty(spark):
    train_texts, text = generate_skewed_texts(1, 100), "w0 w1 ### w0 w2 w999"
    vocab_size = len(set(" ".join(train_texts).split()))
    spelling_penalty = (vocab_size + FIRST_WORD - 1) ** 2 / (vocab_size + 1)
    expected = ReferenceKneserNeyModel(
        train_texts, 3, FIRST_WORD + vocab_size
    ).perplexity(text) * spelling_penalty ** (1 / 7)
    assert compute_perplexities(spark, train_texts, [text]) == pytest.approx(
        [expected], rel=1e-5
    )


def test_frequent_word_contexts_are_split_across_shards(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "PLANNING_SHARE", 1.0)
    train_texts = [generate_text(seed, 100).replace(" ", " the ") for seed in range(20)]
    model = train_language_model(
        make_documents_df(spark, train_texts), ngrams_per_task=1500
    )
    sizes = [len(unpacked(row.counts)) for row in model.counts.collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 450


@pytest.mark.parametrize("order, ngrams_per_task", [(2, 10**6), (3, 40), (4, 10**6)])
def test_sharded_scores_match_reference_model(
    spark, monkeypatch, order, ngrams_per_task
):
    monkeypatch.setattr(perplexity, "PLANNING_SHARE", 1.0)
    train_texts = generate_skewed_texts(1, 100)
    vocab = set(" ".join(train_texts).split())
    texts = [
        text for text in generate_skewed_texts(2, 60) if vocab.issuperset(text.split())
    ] + train_texts[:5]
    model = train_language_model(
        make_documents_df(spark, train_texts), order, ngrams_per_task=ngrams_per_task
    )
    scored_df = with_perplexity(
        make_documents_df(spark, texts), model, ngrams_per_task=ngrams_per_task
    )
    reference_model = ReferenceKneserNeyModel(
        train_texts, order, FIRST_WORD + len(vocab)
    )
    actual = [value for _, value in rows(scored_df, "doc_id", "perplexity")]
    assert actual == pytest.approx(
        [reference_model.perplexity(text) for text in texts], rel=1e-5
    )


def test_quantile_threshold_is_computed_per_language(spark):
    model = train_language_model(
        make_documents_df(spark, generate_skewed_texts(1, 100))
    )
    transforms = {
        "en": str,
        "xx": str.upper,
        None: lambda text: text.replace("w1", "1"),
    }
    texts = [
        (transforms[lang](text), lang)
        for lang in transforms
        for text in generate_skewed_texts(2, 41)
    ]
    docs_df = create_local_df(
        spark, [(n, *text, "web") for n, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    scored_rows = with_perplexity(docs_df, model, quantile=0.75).collect()
    for lang in transforms:
        lang_rows = sorted(
            (row for row in scored_rows if row.lang == lang),
            key=lambda row: row.perplexity,
        )
        assert lang_rows[0].threshold == pytest.approx(
            lang_rows[ceil(0.75 * 41) - 1].perplexity, rel=1.1e-3
        )
        assert [row.kept for row in lang_rows] == [
            row.perplexity <= row.threshold for row in lang_rows
        ]


def test_query_keeps_unlabelled_prose_and_gives_noisy_text_higher_perplexity(
    spark, sample_dir
):
    labelled_ids = {label["doc_id"] for label in read_sample_rows(sample_dir, "labels")}
    rows_by_id = {
        row.doc_id: row
        for row in queries.perplexity_filter(spark, sample_dir).collect()
    }
    noisy_rows, clean_rows = [], []
    for doc in read_sample_rows(sample_dir):
        symbol_count = sum(map(doc["text"].count, "#$%&*|!"))
        if doc["doc_id"] not in labelled_ids:
            (
                noisy_rows
                if symbol_count > len(doc["text"].split()) / 4
                else clean_rows
            ).append(rows_by_id[doc["doc_id"]])
    assert np.mean([row.kept for row in clean_rows]) > 0.95
    clean_p95 = np.quantile([row.perplexity for row in clean_rows], 0.95)
    assert np.mean([row.perplexity > clean_p95 for row in noisy_rows]) > 0.95


def test_salt_bucket_scores_each_block_before_reading_next(spark):
    docs_df = make_documents_df(spark, generate_skewed_texts(1, 20))
    model = train_language_model(docs_df)
    block = build_ngram_blocks(
        docs_df.selectExpr("doc_id AS document", "text"), model.layout
    ).first()
    counts_df = model.pairs.unionByName(model.counts, allowMissingColumns=True)
    shard_rows = counts_df.filter(counts_df.shard == block.shard).collect()
    bucket_iter = iter(
        [row.asDict() | {"owners": None} for row in shard_rows] + [block.asDict()] * 3
    )
    partial_sums = next(perplexity._score_salt_bucket(bucket_iter, model.totals))
    assert sum(partial_sums["tokens"].to_pylist()) == block.ngrams
    assert len(list(bucket_iter)) == 2
