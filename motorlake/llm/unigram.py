"""Count the tokens of a unigram tokenizer (Kudo, 2018) without materialising them.

An Aho-Corasick automaton finds the end position of every vocabulary match in the text. The Viterbi pass stores only
the best score and its token count at each position, so no lattice or backtracking is needed. Segmentation follows
the rules of the SentencePiece and ``tokenizers`` libraries:

- Ties are broken in favour of the path with the longer final piece.
- A character with no single-character piece can match as unknown, scored at the minimum piece score minus 10.
- With byte fallback, an unknown character is one token per UTF-8 byte. Otherwise, consecutive unknowns form one token.

Scores are summed in double precision, matching ``tokenizers``.
"""

import math
import re
from collections.abc import Mapping

import ahocorasick

SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0
# Limits of the per-task token count cache: maximum number of words and maximum word length.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 500_000, 64


class PieceCounter:
    """Counts tokens in normalised text, where spaces are encoded as ``SPACE_MARKER``."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.characters = frozenset(piece for piece in scores if len(piece) == 1)
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback
        # If no piece spans a word and the following space, every path splits there and words can be counted separately.
        can_split_words = SPACE_MARKER in scores and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores
        )
        self.parts = re.compile(
            f"{SPACE_MARKER}*+[^{SPACE_MARKER}]++|{SPACE_MARKER}++"
            if can_split_words
            else "(?s).+"
        )
        self.remembered = _BoundedCache(self._viterbi)

    def count(self, normalised_text: str) -> int:
        """Return the number of tokens in the highest-scoring segmentation."""
        return sum(
            map(self.remembered.__getitem__, self.parts.findall(normalised_text))
        )

    def _viterbi(self, text: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(text)
        token_counts = [0] * (len(text) + 1)
        last_lengths = [0] * (len(text) + 1)
        matches = self.automaton.iter(text)
        if not self.characters.issuperset(text):
            # Represent unknown characters as zero-length matches so that vocabulary pieces always win ties.
            unknown_matches = [
                (pos, (0, self.unknown_score))
                for pos, char in enumerate(text)
                if char not in self.characters
            ]
            matches = sorted([*matches, *unknown_matches])
        for pos, (length, score) in matches:
            end = pos + 1
            start = end - length if length else pos
            path_score = best_scores[start] + score
            if path_score > best_scores[end] or (
                path_score == best_scores[end] and length > last_lengths[end]
            ):
                added_tokens = (
                    1
                    if length
                    else self._unknown_tokens(
                        text[pos], follows_unknown=pos > 0 and not last_lengths[pos]
                    )
                )
                best_scores[end], token_counts[end], last_lengths[end] = (
                    path_score,
                    token_counts[start] + added_tokens,
                    length,
                )
        return token_counts[-1]

    def _unknown_tokens(self, character: str, follows_unknown: bool) -> int:
        return (
            len(character.encode()) if self.byte_fallback else int(not follows_unknown)
        )


class _BoundedCache(dict):
    """Size-limited cache that is cleared when full. A hit costs only a dict lookup."""

    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, word: str) -> int:
        count = self.compute(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count
