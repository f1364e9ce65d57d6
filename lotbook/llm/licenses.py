"""License text detection using a generalized suffix automaton.

The automaton accepts every contiguous word sequence that occurs in a license template. Streaming a document through
it yields its matching statistics: the longest match ending at each word. Sufficiently long matches are aligned to
their templates and chained in order, so notices are detected despite word insertions, deletions and substitutions.
The scan is a single pass with no shuffle, and the automaton's size depends only on the templates.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotbook.llm.arrays import GOLDEN
from lotbook.llm.corpus import chunk_batches, select_texts
from lotbook.llm.license_notices import KEY_PHRASES, NOTICES
from lotbook.llm.words import PUNCTUATION_TABLE, hash_ascii_words

ROOT = 0
PAIR_FILTER_BITS = 20
FINDINGS_SCHEMA = (
    "doc_id LONG, n_words LONG, phrases ARRAY<STRUCT<label: STRING, word: LONG>>, "
    "spans ARRAY<STRUCT<label: STRING, first_word: LONG, last_word: LONG, coverage: DOUBLE>>"
)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    phrases: Sequence[tuple[str, str]] = KEY_PHRASES,
    min_match: int = 3,
    max_gap: int = 12,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Scan documents for license notices and key phrases.

    Returns one row per document: doc_id, n_words, phrases, spans. `phrases` lists the start (label, word) of
    every key phrase occurrence. `spans` lists the passages (label, first_word, last_word, coverage) that cover
    more than `min_coverage` of a notice, using matches of at least `min_match` words that are at most `max_gap`
    words apart. Overlapping spans are resolved by most matched words, then highest coverage, then notice order.

    Words are runs of ASCII letters, digits and characters of any other script, with only A to Z lowercased.
    Word positions are zero-based. A null text has no words.
    """
    scanner = _LicenseScanner(notices, phrases, min_match, max_gap, min_coverage)
    schema = StructType.fromDDL(FINDINGS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], *scanner.findings(batch["text"])], arrow_schema
            )

    return select_texts(docs).mapInArrow(scan_partition, schema)


class SuffixAutomaton:
    """Suffix automaton over multiple templates. Each state groups word sequences with the same end positions."""

    def __init__(self, templates: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link: list[int | None] = [None]
        self.longest = [0]
        prefix_states = []
        for template_id, template in enumerate(templates):
            state = ROOT
            for position, word in enumerate(template):
                state = self._extend(state, word)
                prefix_states.append((state, (template_id, position)))
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, end in prefix_states:
            while state != ROOT:
                self.ends[state].append(end)
                state = self.link[state]

    def matching_statistics(
        self, words: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (position, state, length) for the longest match ending at each (position, word).

        A gap in the positions resets the match.
        """
        state, length, expected_position = ROOT, 0, None
        for position, word in words:
            if position != expected_position:
                state, length = ROOT, 0
            while state != ROOT and word not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.moves[state]:
                state = self.moves[state][word]
                length = length + 1
            expected_position = position + 1
            yield position, state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each (template_id, position) where a suffix of the match ends to the longest such suffix's length."""
        lengths_by_end = {}
        while length >= min_length:
            for end in self.ends[state]:
                lengths_by_end.setdefault(end, length)
            state = self.link[state]
            length = self.longest[state]
        return lengths_by_end

    def _extend(self, state: int | None, word: int) -> int:
        if word in self.moves[state]:
            return self._solid_target(state, word)
        new_state = self._add_state({}, ROOT, self.longest[state] + 1)
        while state is not None and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state is not None:
            self.link[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int | None, word: int) -> int:
        """Return a transition's target state, cloning it first if it also represents longer sequences."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state is not None and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1


@dataclass(frozen=True)
class _MatchChain:
    """A chain of matches against one template, covering `covered` words and ending at position `template_end`."""

    first_word: int
    last_word: int
    template_end: int
    covered: int


class _LicenseScanner:
    """Matches notices and key phrases with a single automaton. Notices are indexed before key phrases."""

    def __init__(
        self, notices, phrases, min_match: int, max_gap: int, min_coverage: float
    ):
        words = hash_ascii_words(
            pa.array([text for _, text in (*notices, *phrases)], pa.string()),
            PUNCTUATION_TABLE,
        )
        if min(words.counts, default=0) < 1 or min_match < 2:
            raise ValueError(
                "there must be templates, each with a word, and min_match must be 2 at least"
            )
        self.labels = [label for label, _ in (*notices, *phrases)]
        self.sizes = words.counts.tolist()
        self.first_phrase = len(notices)
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self.shortest = min(min_match, *self.sizes)
        self.automaton = SuffixAutomaton(
            [part.tolist() for part in np.split(words.hashes, words.offsets[1:-1])]
        )
        self.known_pairs = np.unique(_pair_slots(words.hashes))
        self.lone_words = words.hashes[words.offsets[:-1][words.counts == 1]]

    def findings(self, texts: pa.Array) -> tuple[np.ndarray, list, list]:
        words = hash_ascii_words(texts, PUNCTUATION_TABLE)
        candidate_indices = self._live_places(words.hashes)
        bounds = np.searchsorted(candidate_indices, words.offsets)
        positions = candidate_indices - np.repeat(words.offsets[:-1], np.diff(bounds))
        candidates = list(
            zip(positions.tolist(), words.hashes[candidate_indices].tolist())
        )
        results = [
            self._scan(candidates[start:stop])
            for start, stop in zip(bounds, bounds[1:])
        ]
        return (
            words.counts,
            [phrases for phrases, _ in results],
            [spans for _, spans in results],
        )

    def _live_places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of words that pass the bigram prefilter or match a single-word template.

        Most words form no template bigram with either neighbor and would only reset the automaton.
        """
        bigram_filter = np.zeros(1 << PAIR_FILTER_BITS, bool)
        bigram_filter[self.known_pairs] = True
        bigram_hits = bigram_filter[_pair_slots(hashes)]
        is_candidate = np.isin(hashes, self.lone_words)
        is_candidate[1:] |= bigram_hits
        is_candidate[:-1] |= bigram_hits
        return np.flatnonzero(is_candidate)

    def _scan(self, words: list[tuple[int, int]]) -> tuple[list, list]:
        phrases, matches = [], defaultdict(dict)
        for position, state, max_length in self.automaton.matching_statistics(words):
            if max_length < self.shortest:
                continue
            for (template_id, end), length in self.automaton.occurrences(
                state, max_length, self.shortest
            ).items():
                start = position - length + 1
                is_full_match = length == self.sizes[template_id]
                if template_id >= self.first_phrase:
                    phrases += [(self.labels[template_id], start)] * is_full_match
                elif is_full_match or length >= self.min_match:
                    matches[template_id][start, position - end] = _MatchChain(
                        start, position, end, length
                    )
        return phrases, self._spans(matches) if matches else []

    def _spans(self, matches: dict[int, dict]) -> list[tuple]:
        candidates = [
            (template_id, chain)
            for template_id, template_matches in matches.items()
            for chain in self._chains(template_matches.values())
            if chain.covered > self.min_coverage * self.sizes[template_id]
        ]
        spans, used_positions = [], set()
        for template_id, chain in sorted(
            candidates,
            key=lambda item: (-item[1].covered, self.sizes[item[0]], item[0]),
        ):
            extent = range(chain.first_word, chain.last_word + 1)
            if used_positions.isdisjoint(extent):
                used_positions.update(extent)
                spans.append(
                    (
                        self.labels[template_id],
                        extent[0],
                        extent[-1],
                        chain.covered / self.sizes[template_id],
                    )
                )
        return sorted(spans, key=lambda span: span[1])

    def _chains(self, matches: Iterable[_MatchChain]) -> list[_MatchChain]:
        """Return the best chain ending at each match. A chain must advance in both the text and the template."""
        chains = []
        for match in sorted(matches, key=lambda match: match.last_word):
            best = match
            max_distance = match.covered + self.max_gap
            for previous in reversed(chains):
                distances = (
                    match.last_word - previous.last_word,
                    match.template_end - previous.template_end,
                )
                if distances[0] > max_distance:
                    break
                covered = previous.covered + min(match.covered, *distances)
                if (
                    min(distances) > 0
                    and distances[1] <= max_distance
                    and covered > best.covered
                ):
                    best = _MatchChain(
                        previous.first_word,
                        match.last_word,
                        match.template_end,
                        covered,
                    )
            chains.append(best)
        return chains


def _pair_slots(hashes: np.ndarray) -> np.ndarray:
    return ((hashes[:-1] * GOLDEN + hashes[1:]) >> (64 - PAIR_FILTER_BITS)).view(
        np.int64
    )
