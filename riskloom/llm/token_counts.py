"""Linear-time WordPiece token counting without materializing the tokens (LinMaxMatch; Song et al., 2021).

The vocabulary is stored as a trie. When the next character has no edge, a failure link points to the node for the
suffix left after popping the longest matching pieces off the front. Each node stores the number of pieces popped.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession

from riskloom.llm.batches import BoundedCache, map_texts, sum_groups
from riskloom.llm.words import split_words

CONTINUATION_PREFIX = "##"
# Bounds the size of the broadcast automaton, which has at most one node per vocabulary character.
MAX_VOCABULARY_CHARS = 4_000_000
# As in BERT, split on whitespace and treat each punctuation mark or ASCII symbol as a separate word.
WORD_PATTERN = r"[\p{P}$+<=>^`|~]|[^\s\p{P}$+<=>^`|~]+"

_WORD_START, _INSIDE_WORD, _NO_LINK = 0, 1, -1
_SENTENCEPIECE_WORD_START = "▁"

# For each node: its edges by character, its failure link, and the number of pieces popped along that link.
Automaton = tuple[list[dict[str, int]], list[int], list[int]]


def read_word_pieces(path: str) -> list[str]:
    """Read word pieces from a vocabulary file on the submitting machine. Continuation pieces have a ``##`` prefix.

    The file has one piece per line, or is a SentencePiece ``.model``, whose single characters may also begin a word.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        if piece.startswith(_SENTENCEPIECE_WORD_START) or len(piece) == 1:
            pieces.add(piece.lstrip(_SENTENCEPIECE_WORD_START))
        if not piece.startswith(_SENTENCEPIECE_WORD_START):
            pieces.add(CONTINUATION_PREFIX + piece)
    return sorted(pieces - {""})


def build_automaton(pieces: Iterable[str]) -> Automaton:
    """Build the vocabulary trie and its failure links, with separate roots for word starts and continuations."""
    edges, terminal_nodes = [{}, {}], set()
    for piece in pieces:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _INSIDE_WORD if is_continuation else _WORD_START
        for char in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = edges[node].setdefault(char, len(edges))
            if node == len(edges):
                edges.append({})
        terminal_nodes.add(node)

    failure_links = [_NO_LINK] * len(edges)
    pop_counts = [0] * len(edges)
    queue = deque([_WORD_START, _INSIDE_WORD])
    while queue:
        parent = queue.popleft()
        for char, node in edges[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = _INSIDE_WORD, 1
                continue
            fallback = failure_links[parent]
            num_popped = pop_counts[parent]
            while fallback != _NO_LINK and char not in edges[fallback]:
                fallback, num_popped = (
                    failure_links[fallback],
                    num_popped + pop_counts[fallback],
                )
            if fallback != _NO_LINK:
                failure_links[node], pop_counts[node] = (
                    edges[fallback][char],
                    num_popped,
                )
    return edges, failure_links, pop_counts


def count_pieces(word: str, automaton: Automaton) -> int | None:
    """Count the longest-match-first pieces in a non-empty word, or return None if it cannot be tokenized."""
    edges, failure_links, pop_counts = automaton
    node, count = _WORD_START, 0
    for char in word:
        while char not in edges[node]:
            node, count = failure_links[node], count + pop_counts[node]
            if node == _NO_LINK:
                return None
        node = edges[node][char]
    while node not in (_INSIDE_WORD, _NO_LINK):
        node, count = failure_links[node], count + pop_counts[node]
    return count if node == _INSIDE_WORD else None


def token_counts(spark: SparkSession, text: Column | str, pieces: list[str]) -> Column:
    """Return a struct column with each text's ``n_words``, ``n_tokens`` and ``n_unknown``.

    A word that cannot be tokenized counts as one unknown token. Matching is case-sensitive, and neither texts nor words
    have a length limit. Null or empty texts have zero counts. Rows are processed independently, so duplicate rows get
    equal counts, other columns are ignored and empty input returns no rows.
    """
    if sum(map(len, pieces)) > MAX_VOCABULARY_CHARS:
        raise ValueError(
            f"A vocabulary may hold at most {MAX_VOCABULARY_CHARS} characters"
        )
    automaton = spark.sparkContext.broadcast(build_automaton(pieces))
    word_regex = regex.compile(WORD_PATTERN)

    def count_segment(segment: str) -> bytes:
        counts = [
            count_pieces(word, automaton.value) for word in word_regex.findall(segment)
        ]
        return np.array(
            [len(counts), sum(count or 1 for count in counts), counts.count(None)],
            np.int64,
        ).tobytes()

    count_cache = BoundedCache(count_segment)

    def count_batch(texts: pa.Array) -> pa.Array:
        segments = split_words(texts)
        packed = b"".join(
            map(
                count_cache.__getitem__,
                segments.distinct.to_numpy(zero_copy_only=False),
            )
        )
        columns = np.frombuffer(packed, np.int64).reshape(-1, 3).T
        totals = [
            sum_groups(column[segments.codes], segments.counts) for column in columns
        ]
        return pa.StructArray.from_arrays(totals, ["n_words", "n_tokens", "n_unknown"])

    return map_texts(
        text, count_batch, "struct<n_words: long, n_tokens: long, n_unknown: long>"
    )
