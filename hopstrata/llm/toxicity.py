"""Score texts for toxicity using lexicon matches (hits) and their context.

A hit's strength is its term's weight, halved per unit of edit distance and scaled by context to
distinguish use from mention: quoted or reported hits are down-weighted, and hits addressed to the
reader are doubled. The score is a logistic function of the peak passage strength and the hit
density of the whole text.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from hopstrata.llm.arrays import (
    code_points,
    build_lowercase_table,
    lengths_to_offsets,
    iter_text_batches,
)
from hopstrata.llm.lexicon import NO_TERM, LexiconAutomaton, Term
from hopstrata.llm.rows import prepare_for_python_udf, text_or_empty

THRESHOLD = 0.3
CONTEXT_WORDS = 5
PASSAGE_WORDS = 200
EDIT_FACTOR = 0.5
CONTEXT_FACTORS = {"quoted": 0.15, "reported": 0.4, "plain": 1.0, "addressed": 2.0}

# Seed lexicon of common English insults. Training adds corpus-specific terms.
INSULTS = tuple(
    "asshole bastard cretin dumbass idiot imbecile jackass loser moron pathetic scum scumbag "
    "stupid worthless".split()
)

# Cue words for direct address and reported speech in English, German, French and Spanish.
ADDRESS_WORDS = frozenset(
    "you your yours yourself bist dich dir dein deine toi vous votre tú eres usted ustedes".split()
)
REPORT_WORDS = frozenset(
    "said says wrote called quoted word words term slur sagte schrieb nannte wort "
    "dit écrit traité mot dijo escribió llamó palabra".split()
)

# Leetspeak substitutions. Symbols are replaced only between two word characters.
LEETSPEAK_DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
LEETSPEAK_SYMBOLS = {"@": "a", "$": "s", "!": "i", "*": "*"}

# Matches a quotation that closes on the same line, or a quoted reply line starting with ">".
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]*"|„[^„“\n]*“|“[^“”\n]*”|«[^«»\n]*»|^>.*', re.MULTILINE
)

# Smoothing added to the word count so a single hit does not inflate a short text's density.
_PADDING_WORDS = 50

_HIT_TYPE = pa.struct(
    {
        "position": pa.int32(),
        "word": pa.string(),
        "term": pa.string(),
        "edits": pa.int32(),
        "context": pa.string(),
        "strength": pa.float64(),
    }
)
_ASSESSMENT_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "peak": pa.float64(),
        "density": pa.float64(),
        "hits": pa.list_(_HIT_TYPE),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logit ``coefficients`` for the intercept, log(1 + peak) and log(1 + density).

    ``harmless`` lists legitimate words that resemble a term and are excluded from fuzzy matching.
    For stems it also lists prefixes of the stem's length, which exclude every word they begin.
    """

    terms: tuple[Term, ...] = tuple(map(Term, INSULTS))
    harmless: frozenset[str] = frozenset()
    coefficients: tuple[float, float, float] = (-7.0, 4.5, 2.0)

    def assess(self, text: Column | str) -> Column:
        """Return a struct with the text's ``score`` from 0 to 1 and the contributing ``hits``.

        ``peak`` is the highest total hit strength in any window of ``PASSAGE_WORDS`` words, and
        ``density`` is the strength per 100 words. A null or empty text is scored as having no hits.
        """

        @arrow_udf(from_arrow_type(_ASSESSMENT_TYPE))
        def assess_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scanner = _ToxicityScanner(self)
            for texts in iter_text_batches(batches):
                yield pa.array(list(scanner.assess(texts)), _ASSESSMENT_TYPE)

        return assess_toxicity(text_or_empty(text))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and assessment, based only on ``text``. Duplicates are kept."""
    texts_df = prepare_for_python_udf(docs.select("doc_id", "text"))
    return texts_df.withColumn("found", model.assess("text")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return prepare_for_python_udf(docs).where(model.assess("text")["score"] < threshold)


class _ToxicityScanner:
    def __init__(self, model: ToxicityModel):
        self.model = model
        self.automaton = LexiconAutomaton(model.terms)
        self.letters = build_lowercase_table(r"[\p{L}\p{M}\p{N}]")
        for digit, letter in LEETSPEAK_DIGITS.items():
            self.letters[ord(digit)] = ord(letter)

    def assess(self, texts: list[str]) -> Iterator[dict]:
        """Match all ``texts`` against the lexicon in one batch, then score each from its hits."""
        letters, starts, ends = self._words(code_points(" ".join(["", *texts, ""])))
        term_ids, edits = self.automaton.match(letters, starts, ends)
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        first_word_indices = np.searchsorted(starts, text_starts)
        for index, text in enumerate(texts):
            word_slice = slice(*first_word_indices[index : index + 2])
            offset = text_starts[index]
            words = _Words(text, starts[word_slice] - offset, ends[word_slice] - offset)
            yield self._score(
                dict(self._hits(words, term_ids[word_slice], edits[word_slice])),
                len(words.starts),
            )

    def _words(
        self, char_codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return normalized lowercase code points and the start and end offset of each word."""
        letters = self.letters.take(char_codes)
        for symbol, letter in LEETSPEAK_SYMBOLS.items():
            positions = np.flatnonzero(char_codes == ord(symbol))
            letters[
                positions[(letters[positions - 1] != 0) & (letters[positions + 1] != 0)]
            ] = ord(letter)
        boundaries = np.flatnonzero(np.diff(letters != 0)) + 1
        return letters, boundaries[::2], boundaries[1::2]

    def _hits(
        self, words: "_Words", term_ids: np.ndarray, edits: np.ndarray
    ) -> Iterator[tuple[int, dict]]:
        for index in np.flatnonzero(term_ids != NO_TERM).tolist():
            word = words[index]
            term = self.model.terms[term_ids[index]]
            distance = edits[index]
            word_forms = (word, word[: len(term.text)]) if term.stem else (word,)
            if word.isdigit() or (
                distance and not self.model.harmless.isdisjoint(word_forms)
            ):
                continue
            context = words.context(index)
            hit = {
                "position": words.starts[index],
                "word": word,
                "term": term.text,
                "edits": distance,
                "context": context,
                "strength": term.weight
                * EDIT_FACTOR**distance
                * CONTEXT_FACTORS[context],
            }
            yield index, hit

    def _score(self, hits: dict[int, dict], word_count: int) -> dict:
        word_indices = list(hits)
        prefix_sums = [0.0, *accumulate(hit["strength"] for hit in hits.values())]
        passage_strengths = (
            prefix_sums[bisect_left(word_indices, word_index + PASSAGE_WORDS)]
            - prefix_sums[hit_index]
            for hit_index, word_index in enumerate(word_indices)
        )
        peak = max(passage_strengths, default=0.0)
        density = 100 * prefix_sums[-1] / (word_count + _PADDING_WORDS)
        intercept, peak_coef, density_coef = self.model.coefficients
        logit = (
            intercept
            + peak_coef * math.log1p(peak)
            + density_coef * math.log1p(density)
        )
        score = (1 + math.tanh(logit / 2)) / 2
        return {
            "score": score,
            "peak": peak,
            "density": density,
            "hits": list(hits.values()),
        }


class _Words:
    """The words of a single text, accessible by index."""

    def __init__(self, text: str, starts: Sequence[int], ends: Sequence[int]):
        self.text = text
        self.starts = starts
        self.ends = ends
        self._quotation_edges: list[int] | None = None

    def __getitem__(self, index: int) -> str:
        return self.text[self.starts[index] : self.ends[index]].lower()

    def context(self, index: int) -> str:
        """Classify the word's context, using the nearest cue word unless it is in a quotation."""
        if self._quotation_edges is None:
            quotations = _QUOTATION_PATTERN.finditer(self.text)
            self._quotation_edges = [
                offset for match in quotations for offset in match.span()
            ]
        if bisect_right(self._quotation_edges, self.starts[index]) % 2:
            return "quoted"
        for distance in range(1, CONTEXT_WORDS + 1):
            neighbours = [
                self[i]
                for i in (index - distance, index + distance)
                if 0 <= i < len(self.starts)
            ]
            if not ADDRESS_WORDS.isdisjoint(neighbours):
                return "addressed"
            if not REPORT_WORDS.isdisjoint(neighbours):
                return "reported"
        return "plain"
