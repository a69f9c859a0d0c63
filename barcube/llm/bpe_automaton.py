"""A deterministic finite automaton (DFA) over tokens that accepts exactly the tokenizations BPE produces.

Construction starts from a single state with an arc for every byte. Each merge (u, v) then adds:

- an arc `uv` parallel to every path `u v`, with the same target state as that path;
- a new target state for the `u` arcs, copied from their previous target without the arc `v`. If u = v
  it also omits `uv`, since BPE merges from left to right.

All arcs for a token share a target state, so a state is identified by its missing arcs. A state missing
`v` is also missing every token that later merges create by extending `v`. Transition table columns are
ordered so that these tokens form a contiguous interval, and the table stores only the intervals.

Each word has exactly one accepting path. Encoding finds that path, and decoding emits the
labels of its arcs. See Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024), and Cognetta and Okazaki, "Tokenization as Finite-State Transduction" (2024).
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from barcube.llm.arrays import offsets

START = 0
_NO_TOKEN = -1
# Words longer than this are encoded individually so they don't stall the vectorized batch.
_LONG_WORD_BYTES = 200


@dataclass(frozen=True)
class Automaton:
    """The DFA's transition tables, plus a trie for matching arc labels against the input."""

    gaps: np.ndarray
    """Sorted starts and ends of the intervals of missing arcs, encoded as state * (tokens + 1) + column."""
    column: np.ndarray
    target: np.ndarray
    """The target state of each token's arcs."""
    length: np.ndarray
    """The byte length of each token, or 0 if it has no arc because its merge can never apply."""
    shorter: np.ndarray
    """For each token, the longest token that is a proper prefix of it."""
    trie_edges: np.ndarray
    """Sorted trie edges, encoded as node * 256 + byte. The edge at index i leads to node i + 1."""
    trie_tokens: np.ndarray
    """For each trie edge, the longest token on the path from the root up to and including that edge."""

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        flat_indices = states * (len(self.column) + 1) + self.column[tokens]
        return self.gaps.searchsorted(flat_indices, "right") % 2 == 0

    def accepts(self, tokens: np.ndarray) -> bool:
        """Return whether `tokens` is the canonical BPE tokenization of the word it decodes to."""
        states = np.append(START, self.target[tokens])[:-1]
        return bool(self.length[tokens].all() and self.has_arc(states, tokens).all())

    def encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words delimited by `bounds` in `data`, returning tokens and per-word offsets.

        Uses greedy longest-match search with backtracking. Each prefix of a word has only one
        accepting path, so no position is reached twice and the search runs in linear time.
        """
        token_by_end = np.full(len(data), _NO_TOKEN)
        starts, ends = bounds[:-1], bounds[1:]
        is_long = ends - starts > _LONG_WORD_BYTES
        self._walk_together(data, starts[~is_long], ends[~is_long], token_by_end)
        for start, end in zip(starts[is_long], ends[is_long]):
            path = self._walk_alone(data[start:end])
            token_by_end[start + self.length[path].cumsum() - 1] = path
        is_token_end = token_by_end != _NO_TOKEN
        return token_by_end[is_token_end], offsets(is_token_end)[bounds]

    def _walk_alone(self, word: np.ndarray) -> list[int]:
        longest = self._longest_tokens(
            word, np.arange(len(word)), np.full(len(word), len(word))
        )
        path, pos, token = [], 0, longest[0]
        while True:
            if token == _NO_TOKEN:
                pos -= self.length[path[-1]]
                token = self.shorter[path.pop()]
            elif self.has_arc(self.target[path[-1]] if path else START, token):
                path.append(token)
                pos += self.length[token]
                if pos == len(word):
                    return path
                token = longest[pos]
            else:
                token = self.shorter[token]

    def _walk_together(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        token_by_end: np.ndarray,
    ) -> None:
        """Run a vectorized `_walk_alone`, writing each token to `token_by_end` at the index of its last byte."""
        pos = starts.copy()
        tokens = self._longest_tokens(data, starts, ends)
        while len(pos):
            states = np.where(pos == starts, START, self.target[token_by_end[pos - 1]])
            is_allowed = self.has_arc(states, tokens)
            advancing = np.flatnonzero(is_allowed)
            rejected = np.flatnonzero(~is_allowed)
            pos[advancing] += self.length[tokens[advancing]]
            token_by_end[pos[advancing] - 1] = tokens[advancing]
            advancing = advancing[pos[advancing] < ends[advancing]]
            tokens[advancing] = self._longest_tokens(
                data, pos[advancing], ends[advancing]
            )

            tokens[rejected] = self.shorter[tokens[rejected]]
            while len(rejected := rejected[tokens[rejected] == _NO_TOKEN]):
                prev_tokens = token_by_end[pos[rejected] - 1]
                token_by_end[pos[rejected] - 1] = _NO_TOKEN
                pos[rejected] -= self.length[prev_tokens]
                tokens[rejected] = self.shorter[prev_tokens]
            active = np.flatnonzero(pos < ends)
            pos = pos[active]
            tokens = tokens[active]
            starts = starts[active]
            ends = ends[active]

    def _longest_tokens(
        self, data: np.ndarray, pos: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the longest matching token at each position, bounded by the corresponding end offset."""
        edges = data[pos].astype(np.int64)
        active = np.arange(len(pos))
        longest = np.empty(len(pos), np.int64)
        while len(active):
            longest[active] = self.trie_tokens[edges]
            pos = pos + 1
            edge_keys = (edges + 1) * 256 + data.take(pos, mode="clip")
            edges = self.trie_edges.searchsorted(edge_keys)
            matched = np.flatnonzero(
                (self.trie_edges.take(edges, mode="clip") == edge_keys) & (pos < ends)
            )
            edges = edges[matched]
            active = active[matched]
            pos = pos[matched]
            ends = ends[matched]
        return longest


def compile_merges(
    vocabulary: dict[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> Automaton:
    """Build the automaton from a byte-level vocabulary and its merges, ordered by descending priority.

    Raises `ValueError` unless all 256 bytes are tokens and each merge creates a new token from earlier ones.
    """
    alphabet, rules = _merges_to_ids(vocabulary, merges)
    vocab_size = max(vocabulary.values()) + 1
    column, spans = _columns(alphabet, rules, vocab_size)

    # During construction, a state is represented by the start and end bounds of its missing-arc intervals.
    state_by_token = dict.fromkeys(alphabet, ())
    for (left, right, merged), span in zip(rules, spans):
        state = state_by_token.get(left)
        if (
            state is not None
            and right in state_by_token
            and bisect_right(state, column[right]) % 2 == 0
        ):
            state_by_token[merged] = state_by_token[right]
            state_by_token[left] = _with_gap(state, column[right], column[right] + span)

    state_ids = {
        state: state_id
        for state_id, state in enumerate(dict.fromkeys([(), *state_by_token.values()]))
    }
    gaps = [
        np.array(state, np.int64) + state_id * (vocab_size + 1)
        for state, state_id in state_ids.items()
    ]
    target = np.zeros(vocab_size, np.int64)
    target[list(state_by_token)] = [
        state_ids[state] for state in state_by_token.values()
    ]
    labels = {
        label: token for label, token in vocabulary.items() if token in state_by_token
    }
    return Automaton(
        np.concatenate(gaps),
        np.array(column),
        target,
        *_label_tables(labels, vocab_size),
    )


def _merges_to_ids(
    vocabulary: dict[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> tuple[list[int], list[tuple[int, int, int]]]:
    alphabet = [bytes([byte]) for byte in range(256)]
    known_tokens = set(alphabet)
    if not known_tokens <= vocabulary.keys():
        raise ValueError("the vocabulary must hold all 256 bytes")
    for left, right in merges:
        if (
            not {left, right} <= known_tokens
            or left + right in known_tokens
            or left + right not in vocabulary
        ):
            raise ValueError(
                f"the merge of {left!r} and {right!r} doesn't make a new token of earlier ones"
            )
        known_tokens.add(left + right)
    rules = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in merges
    ]
    return [vocabulary[byte] for byte in alphabet], rules


def _columns(
    alphabet: list[int], rules: list[tuple[int, int, int]], vocab_size: int
) -> tuple[list[int], list[int]]:
    """Return each token's column and, per merge, the column span of its right token and later extensions.

    Columns are assigned in preorder: each token is followed by its extensions, latest merge first.
    """
    width = [1] * vocab_size
    column = [0] * vocab_size
    spans = []
    for left, right, merged in reversed(rules):
        column[merged] = width[left]
        width[left] += width[merged]
        spans.append(width[right])
    for byte, start_column in zip(
        alphabet, offsets([width[byte] for byte in alphabet]).tolist()
    ):
        column[byte] = start_column
    for left, _, merged in rules:
        column[merged] += column[left]
    return column, spans[::-1]


def _with_gap(state: tuple[int, ...], start: int, end: int) -> tuple[int, ...]:
    lo = bisect_left(state, start)
    hi = bisect_right(state, end)
    start_bound = () if lo % 2 else (start,)
    end_bound = () if hi % 2 else (end,)
    return state[:lo] + start_bound + end_bound + state[hi:]


def _label_tables(labels: dict[bytes, int], vocab_size: int) -> tuple[np.ndarray, ...]:
    """Build the automaton's `length`, `shorter`, `trie_edges` and `trie_tokens` arrays."""
    prefixes = {label[:end] for label in labels for end in range(1, len(label) + 1)}
    length = np.zeros(vocab_size, np.int64)
    shorter = np.full(vocab_size, _NO_TOKEN)
    nodes, edges, tokens = {b"": 0}, [], [_NO_TOKEN]
    for prefix in sorted(prefixes, key=lambda prefix: (len(prefix), prefix)):
        parent = nodes[prefix[:-1]]
        nodes[prefix] = len(nodes)
        edges.append(parent * 256 + prefix[-1])
        tokens.append(labels.get(prefix, tokens[parent]))
        if prefix in labels:
            length[labels[prefix]], shorter[labels[prefix]] = (
                len(prefix),
                tokens[parent],
            )
    return length, shorter, np.array(edges), np.array(tokens[1:])
