"""Vectorized fuzzy word lookup that runs each word's Levenshtein automaton over a trie of terms."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickframe.llm.tokens import utf8_bytes
from tickframe.operators.arrays import sizes_to_offsets, concat_ranges

MAX_EDITS = 2

# A word's automaton states must fit in the bits of a 32-bit integer. Longer terms are matched exactly.
MAX_TERM_LENGTH = 30 - MAX_EDITS

_WORDS_PER_WALK = 2048


def max_edits_for_term(term: str) -> int:
    """Return the allowed edit distance. Short terms must match exactly, since almost any edit gives another word."""
    return 0 if len(term) < 4 else 1 if len(term) < 9 else MAX_EDITS


class Lexicon:
    """A trie of terms, stored as arrays indexed by node. Nodes are in level order, so siblings are adjacent."""

    def __init__(self, terms: Iterable[str]) -> None:
        self.terms = sorted(set(terms))
        if "" in self.terms:
            raise ValueError("A term must not be empty.")
        self.long_terms = [term for term in self.terms if len(term) > MAX_TERM_LENGTH]
        trie_terms = [term for term in self.terms if len(term) <= MAX_TERM_LENGTH]
        prefixes = {term[: n + 1] for term in trie_terms for n in range(len(term))}
        prefixes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}

        last_letters = [ord(prefix[-1]) if prefix else 0 for prefix in prefixes]
        self.alphabet, self.letter = np.unique(last_letters, return_inverse=True)
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]], np.int64
        )
        self.n_children = np.bincount(parents, minlength=len(prefixes))
        self.first_child = 1 + sizes_to_offsets(self.n_children)

        # Per node: the edit limit of the term ending there, and the edit and word length bounds for pruning its subtree.
        self.accepts = np.full(len(prefixes), -1)
        self.most_edits = np.zeros(len(prefixes), np.int64)
        self.word_lengths = np.zeros(len(prefixes), np.uint32)
        for term in trie_terms:
            edits, path = max_edits_for_term(term), [
                node_by_prefix[term[:n]] for n in range(len(term) + 1)
            ]
            self.accepts[path[-1]] = edits
            self.most_edits[path] = np.maximum(self.most_edits[path], edits)
            self.word_lengths[path] |= sum(
                1 << length
                for length in range(len(term) - edits, len(term) + edits + 1)
            )

    def distances(self, words: pa.Array) -> np.ndarray:
        """Return each word's edit distance to the nearest term within that term's edit limit, or -1 if there is none.

        An adjacent transposition counts as one edit.
        """
        lengths = pc.utf8_length(words).to_numpy()
        min_distances = np.where(
            pc.is_in(words, pa.array(self.long_terms, words.type)), 0, MAX_EDITS + 1
        )
        candidates = np.flatnonzero(
            int(self.word_lengths[0]) >> np.minimum(lengths, 31).astype(np.int64) & 1
        )
        for start in range(0, len(candidates), _WORDS_PER_WALK):
            batch_indices = candidates[start : start + _WORDS_PER_WALK]
            min_distances[batch_indices] = self._walk(
                words.take(batch_indices), lengths[batch_indices]
            )
        return np.where(min_distances > MAX_EDITS, -1, min_distances)

    def _walk(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Traverse the trie breadth-first and return each word's minimum accepted edit distance.

        Bit i of `states[e]` is set if the path to `node` is within e edits of the word's first i letters.
        In `pending_swaps[e]`, the path has read letter i early and needs letter i - 1 next to complete the
        transposition with e + 1 edits.
        """
        letter_bits = self._letter_bits(words, lengths)
        accept_mask = np.uint32(1) << lengths.astype(np.uint32)
        min_distances = np.full(len(words), MAX_EDITS + 1)
        word_index = np.arange(len(words))
        node = np.zeros(len(words), np.int64)
        states = np.repeat(
            (2 << np.arange(MAX_EDITS + 1, dtype=np.uint32))[:, None] - 1,
            len(words),
            axis=1,
        )
        pending_swaps = np.zeros_like(states[1:])
        while len(word_index):
            fanout = self.n_children[node]
            node = concat_ranges(self.first_child[node], fanout)
            word_index = np.repeat(word_index, fanout)
            prev_states = np.repeat(states, fanout, axis=1)

            matches = letter_bits[word_index * len(self.alphabet) + self.letter[node]]
            states = prev_states << 1 & matches
            states[1:] |= np.repeat(pending_swaps, fanout, axis=1) & matches << 1
            for edits in range(1, MAX_EDITS + 1):
                states[edits] |= (
                    prev_states[edits - 1]
                    | (prev_states[edits - 1] | states[edits - 1]) << 1
                )
            within_edit_limit = np.choose(self.most_edits[node], states) != 0
            active = np.flatnonzero(
                within_edit_limit
                & (self.word_lengths[node] & accept_mask[word_index] != 0)
            )
            word_index = word_index[active]
            node = node[active]
            states = states[:, active]
            pending_swaps = prev_states[:-1, active] << 2 & matches[active]

            distance = np.count_nonzero(states & accept_mask[word_index] == 0, axis=0)
            accepted = distance <= self.accepts[node]
            np.minimum.at(min_distances, word_index[accepted], distance[accepted])
        return min_distances

    def _letter_bits(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return, for each word and alphabet letter, a bitmask of the states reached by reading that letter."""
        code_points = np.frombuffer(
            utf8_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        letter_index = np.minimum(
            np.searchsorted(self.alphabet, code_points), len(self.alphabet) - 1
        )
        state_bits = (self.alphabet[letter_index] == code_points) << concat_ranges(
            np.ones_like(lengths), lengths
        )
        word_index = np.repeat(np.arange(len(words)), lengths)
        masks = np.zeros(len(words) * len(self.alphabet), np.uint32)
        np.add.at(
            masks,
            word_index * len(self.alphabet) + letter_index,
            state_bits.astype(np.uint32),
        )
        return masks
