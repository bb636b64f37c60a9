"""Detect license notices with a positional inverted index of their rarest words, using only native Spark expressions.

For each template, the index stores the two words of its first key phrase with the lowest document frequency, along with
their offsets. Subtracting the offset from a word's position in a text gives a possible start position, and a start that
both words agree on becomes a candidate. Only candidates are verified against the full template.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_intersect,
    coalesce,
    col,
    exists,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from scoreloom.llm.expressions import bind_once, typed_literal
from scoreloom.llm.license_templates import BASE_PHRASES, NOTICE_TEMPLATES, Template
from scoreloom.sources.stored import VersionedFolder

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TEMPLATES_TYPE = """array<struct<label: string, words: array<string>, weights: array<double>,
    phrases: array<struct<place: int, words: array<string>>>, not_before: array<string>>>"""
# A candidate is packed into one long: template index * _STRIDE + start position of the first key phrase.
_STRIDE = 1 << 32


def extract_words(text: Column) -> Column:
    lowered = translate(
        coalesce(text.cast("string"), lit("")),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def _parse_template(template: Template) -> tuple[list[str], list[dict]]:
    words, phrases = [], []
    for i, part in enumerate(
        re.split(r"[\[\]]", template.wording.translate(_LOWERCASE_TABLE))
    ):
        part_words = re.findall(WORD_PATTERN, part)
        if i % 2 and part_words:
            phrases.append({"place": len(words), "words": part_words})
        words += part_words
    if not phrases:
        raise ValueError(
            f"The template of {template.label} needs a key phrase in brackets."
        )
    return words, phrases


@dataclass(frozen=True)
class LicenseIndex:
    """License templates and the inverse document frequency (IDF) of each of their words.

    A match requires every key phrase, with those after the first within ``drift`` words of their expected positions.
    Its score is the IDF-weighted fraction of template words found within that tolerance, and must be at least
    ``min_score``.
    """

    templates: Sequence[Template]
    idf: Mapping[str, float]
    drift: int = 3
    min_score: float = 0.3

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        templates: Sequence[Template] = (*BASE_PHRASES, *NOTICE_TEMPLATES),
    ) -> "LicenseIndex":
        """Compute the IDF of each template word over ``docs``. One count per word is collected to the driver."""
        vocabulary = sorted(
            {word for template in templates for word in _parse_template(template)[0]}
        )
        matched_words = array_intersect(
            extract_words(col("text")), typed_literal(vocabulary, "array<string>")
        )
        # Append an empty-string sentinel to every document to get the document count from the same aggregation.
        occurrences = docs.select(
            explode(array_append(matched_words, "")).alias("word")
        )
        doc_freq = dict(occurrences.groupBy("word").count().collect())
        n_docs = doc_freq.get("", 0)
        return cls(
            templates,
            {
                word: 1 + math.log((1 + n_docs) / (1 + doc_freq.get(word, 0)))
                for word in vocabulary
            },
        )

    def save(self, store: VersionedFolder) -> None:
        """Persist the index so that later scans can skip the counting pass."""
        store.add_version(**asdict(self))

    @classmethod
    def load(cls, store: VersionedFolder) -> "LicenseIndex":
        saved = store.details()
        templates = tuple(
            Template(label, wording, tuple(terms))
            for label, wording, terms in saved["templates"]
        )
        return cls(**saved | {"templates": templates})

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words`` and ``matches``, an array of (``word``, ``template``, ``label``, ``score``) in text order.

        ``word`` is the zero-based position of the first key phrase. A null or empty text has no words and no matches.
        Returns one row per input row, preserves all columns that are not overwritten, and requires no shuffle.
        """

        def find_matches(words: Column) -> Column:
            scored = transform(
                self._candidates(words),
                lambda candidate: self._verified(candidate, words),
            )
            matches = sort_array(
                F.filter(scored, lambda match: match.score >= self.min_score)
            )
            return struct(
                size(words).cast("long").alias("n_words"), matches.alias("matches")
            )

        # Use a generator so the scan is evaluated once per row, regardless of downstream projections and filters.
        scanned = inline(transform(array(extract_words(col("text"))), find_matches))
        return docs.drop("n_words", "matches").select("*", scanned)

    def _candidates(self, words: Column) -> Column:
        rarest = defaultdict(list)
        second_rarest = defaultdict(list)
        for template_idx, template in enumerate(self.templates):
            phrase = _parse_template(template)[1][0]["words"]
            offsets_by_rarity = sorted(
                range(len(phrase)),
                key=lambda i: (-self.idf[phrase[i]], -len(phrase[i])),
            )
            for postings, offset in zip((rarest, second_rarest), offsets_by_rarity * 2):
                postings[phrase[offset]].append(template_idx * _STRIDE - offset)

        def probe_index(postings: dict[str, list[int]]) -> Column:
            index = typed_literal(postings, "map<string, array<long>>")
            hits = F.filter(
                sequence(lit(0), size(words) - 1),
                lambda pos: words[pos].isin(list(postings)),
            )
            return flatten(
                transform(
                    hits,
                    lambda pos: transform(index[words[pos]], lambda base: base + pos),
                )
            )

        candidates = array_intersect(probe_index(rarest), probe_index(second_rarest))
        in_bounds = F.filter(
            candidates, lambda candidate: pmod(candidate, lit(_STRIDE)) < size(words)
        )
        has_rare_word = exists(words, lambda word: word.isin(list(rarest)))
        return when(has_rare_word, in_bounds).otherwise(array())

    def _verified(self, candidate: Column, words: Column) -> Column:
        """Verify a candidate against its template and return the match struct.

        The score is null if a key phrase is missing or the text names a more specific license.
        """
        entries = []
        for template in self.templates:
            template_words, phrases = _parse_template(template)
            weights = [self.idf[word] for word in template_words]
            entries.append(
                template._asdict()
                | {"words": template_words, "weights": weights, "phrases": phrases}
            )
        template_idx = shiftright(candidate, 32).cast("int")
        phrase_start = (candidate % _STRIDE).cast("int")

        def occurs_near(phrase: Column, pos: Column, drift: Column) -> Column:
            def matches_at_shift(shift: Column) -> Column:
                return when(
                    pos + shift >= 0,
                    F.slice(words, pos + shift + 1, size(phrase)) == phrase,
                )

            return exists(sequence(-drift, drift), matches_at_shift).eqNullSafe(True)

        def sum_weights(weights: Column) -> Column:
            return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)

        def build_match(template: Column) -> Column:
            start = phrase_start - template.phrases[0].place
            drift = lit(self.drift)
            has_phrase = transform(
                template.phrases,
                lambda phrase, i: occurs_near(
                    phrase.words, start + phrase.place, least(i, lit(1)) * drift
                ),
            )
            matched_weights = transform(
                template.words,
                lambda word, i: occurs_near(array(word), start + i, drift).cast("int")
                * template.weights[i],
            )
            next_word = get(words, phrase_start + size(template.phrases[0].words))
            is_excluded = array_contains(template.not_before, next_word).eqNullSafe(
                True
            )
            is_match = ~array_contains(has_phrase, False) & ~is_excluded
            score = when(
                is_match, sum_weights(matched_weights) / sum_weights(template.weights)
            )
            fields = {
                "word": phrase_start,
                "template": template_idx,
                "label": template.label,
                "score": score,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        return bind_once(
            typed_literal(entries, _TEMPLATES_TYPE)[template_idx], build_match
        )
