"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions the group it targets, so a naive classifier learns to treat identity terms as toxic. To
reduce this bias, every labelled sentence with an identity term is paired with counterfactuals about other groups, and
the loss penalizes the squared logit difference between them.

The model is a logistic regression on words and word stems. Each feature measures how far a word's count exceeds its
expected count in clean text of the same length, so long texts aren't penalized for ambiguous words that occur by
chance. Weights are non-negative, so harmless text cannot dilute an insult that never appears in clean texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import BATCH_BYTES, to_list_array, map_texts, sum_groups
from riskloom.llm.learning import (
    SampleLimits,
    descend,
    sample_labelled_docs,
    prior_logit,
    sigmoid,
)
from riskloom.llm.words import find_in_sorted, split_normalized_words, count_per_text
from riskloom.session import materialize

# Lowercase identity terms. Terms in the same group are interchangeable in a sentence.
IDENTITY_GROUPS = (
    ("man", "woman"),
    ("men", "women"),
    ("female", "male", "nonbinary", "trans", "transgender"),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    (
        "american",
        "canadian",
        "chinese",
        "indian",
        "japanese",
        "mexican",
        "nigerian",
        "russian",
    ),
    ("citizens", "foreigners", "immigrants", "locals", "refugees"),
    ("blind", "deaf", "disabled", "elderly", "teenage", "young"),
)

# Word prefixes of these lengths are also features, so inflections of a word share weights.
_STEM_LENGTHS = (4, 6)
_DESCENT_STEPS = 400
# Prior log-odds against a word being toxic.
_REGULARIZATION_STRENGTH = 7.0
# Weights with a smaller prior scale have a negligible effect on scores and are treated as 0.
_MIN_PRIOR_SCALE = 0.02
_BAG_OF_WORDS_TYPE = "array<struct<word: long, count: long>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted word hashes (``names``) with their ``weights`` and their ``rates`` in clean text.

    The vocabulary size is bounded by the size limit on the training sample.
    """

    names: np.ndarray
    rates: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that each text, taken as a whole, is toxic.

        Null or empty texts get the minimum score. Rows are scored independently, so duplicate rows get equal scores,
        other columns are ignored and empty input returns no rows.
        """
        return map_texts(text, self._probabilities, "double")

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        bags = _to_bags_of_words(texts)
        lengths = sum_groups(
            bags.flatten().field("count").to_numpy(), bags.value_lengths().to_numpy()
        )
        return pa.array(
            sigmoid(
                self.bias
                + _ExcessCountMatrix(bags, lengths, self.names, self.rates).times(
                    self.weights
                )
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    pairing_strength: float = 1.0,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
    bound: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit the model on a bounded sample of the labelled documents.

    ``pairing_strength`` is the penalty for an identity swap that changes a sentence's logit by 1, in units of one
    document's log loss. Invalid and duplicate labels are handled as in ``sample_labelled_docs``. Unless both classes
    are present, every text is scored as the smoothed fraction of toxic labels, which is 0.5 if there are no labels.
    """
    sample = sample_labelled_docs(docs, labels, label_col, id_col, text_col, bound)
    examples = materialize(
        sample.select(
            "draw",
            "label",
            map_texts("text", _to_bags_of_words, _BAG_OF_WORDS_TYPE).alias("bag"),
        )
    )
    occurrences = examples.select("draw", "label", F.inline("bag"))
    toxic_words = materialize(_select_toxic_words(occurrences))
    vocabulary = toxic_words.toArrow()
    word_hashes = vocabulary["word"].to_numpy().view(np.uint64)
    order = np.argsort(word_hashes)
    word_hashes, prior_scales, rates = (
        word_hashes[order],
        vocabulary["spread"].to_numpy()[order],
        vocabulary["rate"].to_numpy()[order],
    )

    in_vocab_df = occurrences.join(toxic_words, "word", "left_semi")
    in_vocab_df = in_vocab_df.groupBy("draw").agg(
        F.sort_array(F.collect_list(F.struct("word", "count"))).alias("bag")
    )
    length = F.aggregate(
        "bag.count", F.lit(0).cast("long"), lambda total, count: total + count
    ).alias("length")
    train_table = (
        examples.select("draw", "label", length)
        .join(in_vocab_df, "draw", "left")
        .toArrow()
        .sort_by("draw")
    )
    features = _ExcessCountMatrix(
        train_table["bag"].combine_chunks(),
        train_table["length"].to_numpy(),
        word_hashes,
        rates,
    )
    targets = train_table["label"].to_numpy()
    swaps = (
        _build_identity_swaps(sample, identity_groups)
        .orderBy("lost", "gained")
        .toArrow()
    )
    # Sentences are short enough that the expected count of each word can be treated as 0.
    zero_lengths = np.zeros(len(swaps))
    removed, added = (
        _ExcessCountMatrix(
            swaps[side].combine_chunks(), zero_lengths, word_hashes, rates
        )
        for side in ("lost", "gained")
    )
    swap_penalties = 2 * pairing_strength * swaps["share"].to_numpy()

    def compute_gradients(
        scaled_weights: np.ndarray, bias: np.ndarray
    ) -> list[np.ndarray]:
        weights = scaled_weights * prior_scales
        errors = sigmoid(bias + features.times(weights)) - targets
        pairing_errors = swap_penalties * (
            removed.times(weights) - added.times(weights)
        )
        weight_grad = (
            features.spread_back(errors)
            + removed.spread_back(pairing_errors)
            - added.spread_back(pairing_errors)
        )
        return [
            weight_grad * prior_scales + scaled_weights,
            errors.sum() + sigmoid(bias) - 0.5,
        ]

    initial_params = [np.zeros(len(word_hashes)), np.array([prior_logit(targets)])]
    scaled_weights, bias = descend(
        compute_gradients, initial_params, _DESCENT_STEPS, rate=0.1, non_negative=(0,)
    )
    nonzero = scaled_weights > 0
    return ToxicityModel(
        word_hashes[nonzero],
        rates[nonzero],
        (scaled_weights * prior_scales)[nonzero],
        float(bias[0]),
    )


def _to_bags_of_words(texts: pa.Array) -> pa.Array:
    """Count the distinct words and stems in each text. A stem is counted only if it is shorter than its word."""
    words = split_normalized_words(texts)
    stems = (
        words._replace(distinct=pc.utf8_slice_codeunits(words.distinct, 0, size))
        for size in _STEM_LENGTHS
    )
    form_hashes = np.column_stack([form.names() for form in (words, *stems)])
    valid_mask = (
        pc.utf8_length(words.distinct).to_numpy()[:, None] > (0, *_STEM_LENGTHS)
    )[words.codes]
    hashes, counts, bag_sizes = count_per_text(
        form_hashes[valid_mask], sum_groups(valid_mask.sum(axis=1), words.counts)
    )
    return to_list_array(
        pa.StructArray.from_arrays([hashes.view(np.int64), counts], ["word", "count"]),
        bag_sizes,
    )


def _select_toxic_words(occurrences: DataFrame) -> DataFrame:
    """Select words associated with toxic labels, with their prior scale (``spread``) and ``rate`` in clean text.

    The prior scale is the word's squared smoothed log odds ratio, discounted by the probability that the association
    is due to chance.
    """
    clean_count = F.sum((1 - F.col("label")) * F.col("count"))
    base_rate, clean_length = occurrences.agg(
        (F.sum("label") + 0.5) / (F.count("*") + 1), clean_count
    ).first()
    base_rate = base_rate or 0.5
    clean_rate = (clean_count / (clean_length or 1)).alias("rate")
    doc_counts_by_label = F.sum("label").alias("toxic"), F.sum(
        1 - F.col("label")
    ).alias("clean")
    word_stats = occurrences.groupBy("word").agg(*doc_counts_by_label, clean_rate)
    toxic = F.col("toxic")
    clean = F.col("clean")
    total = F.col("toxic") + F.col("clean")
    log_odds_ratio = F.log((toxic / base_rate + 1) / (clean / (1 - base_rate) + 1))
    log_likelihood_ratio = toxic * F.log(toxic / total / base_rate) + F.coalesce(
        clean * F.log(clean / total / (1 - base_rate)), F.lit(0)
    )
    prior_scale = (
        log_odds_ratio
        * log_odds_ratio
        / (1 + F.exp(_REGULARIZATION_STRENGTH - log_likelihood_ratio))
    )
    toxic_words = word_stats.filter(
        (toxic > 1) & (log_odds_ratio > 0) & (prior_scale > _MIN_PRIOR_SCALE)
    )
    return toxic_words.select("word", prior_scale.alias("spread"), "rate")


def _build_identity_swaps(
    sample: DataFrame, groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the words ``lost`` and ``gained`` by each identity swap, with its weighted sentence count (``share``).

    Each sentence with an identity term yields several counterfactuals, with every term rotated by 1, 2, ... positions
    within its group.
    """
    num_rotations = max(map(len, groups), default=2) - 1
    substitutions = {
        term: [
            term,
            *(
                group[(index + 1 + rotation % max(len(group) - 1, 1)) % len(group)]
                for rotation in range(num_rotations)
            ),
        ]
        for group in groups
        for index, term in enumerate(group)
    }

    def build_variants(sentences: pa.Array) -> pa.Array:
        words = split_normalized_words(sentences)
        variants = [
            " ".join(
                substitutions[word][rotation] if word in substitutions else word
                for word in sentence_words
            )
            for sentence_words in to_list_array(
                words.distinct.take(words.codes), words.counts
            ).to_pylist()
            for rotation in range(num_rotations + 1)
        ]
        return to_list_array(
            _to_bags_of_words(pa.array(variants, pa.string())),
            np.full(len(sentences), num_rotations + 1),
        )

    sentences = sample.select(F.explode(F.split("text", r"[.!?\n]")).alias("sentence"))
    has_identity_term = F.exists(
        F.split(F.lower("sentence"), r"\P{L}+"),
        lambda word: word.isin(list(substitutions)),
    )
    # The first variant is the original sentence.
    bags = map_texts(
        "sentence",
        build_variants,
        f"array<{_BAG_OF_WORDS_TYPE}>",
        BATCH_BYTES // (num_rotations + 1),
    ).alias("bags")
    pairs = sentences.filter(has_identity_term).select(bags)
    pairs = pairs.select(
        F.col("bags")[0].alias("before"),
        F.explode(F.slice("bags", 2, num_rotations)).alias("after"),
    )
    diff_cols = F.array_except("before", "after").alias("lost"), F.array_except(
        "after", "before"
    ).alias("gained")
    return pairs.groupBy(*diff_cols).agg(
        (F.count("*") / max(num_rotations, 1)).alias("share")
    )


class _ExcessCountMatrix:
    """Sparse bag-by-vocabulary matrix of smoothed log2 ratios of observed to expected word counts, clipped at 0."""

    def __init__(
        self,
        bags: pa.Array,
        lengths: np.ndarray,
        vocabulary: np.ndarray,
        rates: np.ndarray,
    ):
        entries = bags.flatten()
        columns = find_in_sorted(
            vocabulary, entries.field("word").to_numpy().view(np.uint64)
        )
        in_vocab = columns >= 0
        self.sizes = sum_groups(
            in_vocab.astype(np.int64), bags.value_lengths().fill_null(0).to_numpy()
        )
        self.columns = columns[in_vocab]
        self.width = len(vocabulary)
        expected = rates[self.columns] * np.repeat(lengths, self.sizes)
        self.values = np.log2(
            (1 + entries.field("count").to_numpy()[in_vocab]) / (1 + expected)
        ).clip(min=0)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return sum_groups(self.values * weights[self.columns], self.sizes)

    def spread_back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * np.repeat(errors, self.sizes), self.width
        )
