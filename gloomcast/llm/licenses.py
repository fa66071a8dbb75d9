"""Detect license texts and notices by word bigram similarity, using only column expressions.

A passage matches a template if the Dice coefficient of their bigram sets meets the threshold:
2|P ∩ T| / (|P| + |T|). A document's passages are its full text and each paragraph, line and
sentence, so short notices are detected inside long texts. Long templates are also compared with
each span of license bigrams, so they match regardless of paragraph and line breaks.

An intersection is no larger than either set, so set sizes alone prune most templates without false
negatives, first per document and then per passage. No shuffle is required.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    from_json,
    get,
    least,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gloomcast.llm.frames import let, text_or_empty
from gloomcast.llm.license_texts import TEMPLATES

# Canonical words mapped to their variants, which do not distinguish one license from another.
EQUIVALENT_WORDS = {
    "license": ("licence",),
    "licensed": ("licenced", "released", "distributed", "published", "available"),
    "work": ("project", "program", "library", "code", "content", "file", "article"),
    "http": ("https",),
}
_WORD = r"[\p{L}\p{N}]++(?:\.\p{N}++)?"
# Copyright statements vary between copies. Match through the year to the end of the sentence.
_COPYRIGHT = r"copyright (?:\(c\) |© )?\d{4}[^.\n]{0,80}?(?=\.|\n|$| all rights)"
_PASSAGE_BREAKS = (r"\n\s*\n", r"\n", r"(?<=[.!?])\s|\n")
# Maximum number of consecutive unmatched bigrams within a span, e.g. a copyright holder's name.
MAX_GAP = 10
# Minimum template size for span matching. Spans have no natural boundaries, so they would falsely
# match any short notice that starts with the same words.
LONG_TEMPLATE_BIGRAMS = 20
_TEMPLATES_SCHEMA = "array<struct<license: string, bigrams: array<long>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    text: str = "text",
    threshold: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` array of (``license``, ``similarity``) matches, most similar first.

    ``templates`` holds (license name, text) pairs, and a license may have several. Each passage
    matches only its most similar template, and each license is listed once with its best score.
    Ties are broken by ascending name. Case, punctuation, comment markers and copyright statements
    are ignored. Null, empty and unmatched texts get an empty array.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    index = _index(docs.sparkSession, templates)
    all_templates = from_json(lit(json.dumps(index)), _TEMPLATES_SCHEMA)
    license_bigrams = sorted(
        {bigram for template in index for bigram in template["bigrams"]}
    )

    def meets_threshold(overlap: Column, size: Column, template: Column) -> Column:
        return _dice_coefficient(overlap, size, template) >= threshold

    def find_candidates(known_bigrams: Column) -> Column:
        """Return templates whose similarity upper bound for this document meets the threshold."""

        def can_match(overlap: Column, template: Column) -> Column:
            return let(overlap, lambda size: meets_threshold(size, size, template))

        return F.filter(
            all_templates,
            lambda t: can_match(least(F.size(known_bigrams), F.size(t["bigrams"])), t)
            & can_match(F.size(array_intersect(known_bigrams, t["bigrams"])), t),
        )

    def find_best_match(bigrams: Column, candidates: Column) -> Column:
        size = F.size(bigrams)

        def score_template(template: Column) -> Column:
            overlap = F.size(array_intersect(bigrams, template["bigrams"]))
            sort_key = -_dice_coefficient(overlap, size, template)
            return struct(sort_key.alias("order"), template["license"].alias("license"))

        eligible_templates = F.filter(
            candidates,
            lambda t: meets_threshold(least(size, F.size(t["bigrams"])), size, t),
        )
        return array_min(transform(eligible_templates, score_template))

    def find_matches(
        doc: Column, bigrams: Column, hits: Column, candidates: Column
    ) -> Column:
        def match_passage(hashes: Column, choices: Column) -> Column:
            return let(
                array_distinct(hashes), lambda unique: find_best_match(unique, choices)
            )

        def match_spans(long_templates: Column) -> Column:
            spans = _if_any_templates(long_templates, _matching_spans(bigrams, hits))
            return transform(spans, lambda span: match_passage(span, long_templates))

        passages = array_distinct(concat(*(split(doc, sep) for sep in _PASSAGE_BREAKS)))
        passage_matches = transform(
            array_remove(passages, doc),
            lambda p: match_passage(_hash_bigrams(p), candidates),
        )
        long_templates = F.filter(
            candidates, lambda t: F.size(t["bigrams"]) >= LONG_TEMPLATE_BIGRAMS
        )
        best_matches = concat(
            _if_any_templates(
                candidates,
                array_append(passage_matches, match_passage(bigrams, candidates)),
            ),
            let(long_templates, match_spans),
        )
        return sort_array(
            F.filter(best_matches, lambda match: -match["order"] >= threshold)
        )

    def detect_licenses(doc: Column, bigrams: Column) -> Column:
        def match_candidates(hits: Column) -> Column:
            known_bigrams = array_distinct(
                transform(hits, lambda pos: get(bigrams, pos))
            )
            return let(
                let(known_bigrams, find_candidates),
                partial(find_matches, doc, bigrams, hits),
            )

        positions = sequence(lit(0), F.size(bigrams))
        hits = F.filter(positions, lambda pos: get(bigrams, pos).isin(license_bigrams))
        return let(let(hits, match_candidates), _best_match_per_license)

    licenses = let(
        _normalise(text),
        lambda doc: let(_hash_bigrams(doc), partial(detect_licenses, doc)),
    )
    return docs.withColumn("licenses", licenses)


def _normalise(text: Column | str) -> Column:
    return regexp_replace(lower(text_or_empty(text)), _COPYRIGHT, "")


def _hash_bigrams(normalised: Column) -> Column:
    """Hash each pair of consecutive words after mapping variants to their canonical form."""
    canonical = {
        variant: word
        for word, variants in EQUIVALENT_WORDS.items()
        for variant in variants
    }
    canonical_map = map_from_arrays(lit(list(canonical)), lit(list(canonical.values())))
    words = transform(
        regexp_extract_all(normalised, lit(_WORD), 0),
        lambda word: when(word.isin(*canonical), canonical_map[word]).otherwise(word),
    )

    def hash_pairs(tokens: Column) -> Column:
        next_words = F.slice(tokens, 2, F.size(tokens))
        return transform(next_words, lambda word, i: xxhash64(get(tokens, i), word))

    return let(words, hash_pairs)


def _matching_spans(bigrams: Column, hits: Column) -> Column:
    """Return bigram spans bounded by the positions in ``hits``, split at gaps over ``MAX_GAP``."""

    def find_boundaries(direction: int) -> Column:
        def is_boundary(pos: Column, i: Column) -> Column:
            gap = F.abs(get(hits, i + direction) - pos) - 1
            return coalesce(gap > MAX_GAP, lit(True))

        return F.filter(hits, is_boundary)

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.slice(bigrams, first + 1, last - first + 1),
    )


def _if_any_templates(templates: Column, items: Column) -> Column:
    """Return ``items``, short-circuiting to an empty array if there are no templates."""
    return when(F.size(templates) > 0, items).otherwise(array())


def _dice_coefficient(overlap: Column, size: Column, template: Column) -> Column:
    return 2 * overlap / (size + F.size(template["bigrams"]))


def _index(spark: SparkSession, templates: Sequence[tuple[str, str]]) -> list[dict]:
    """Compute each template's bigrams with the same expressions used for documents."""
    pairs = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    templates_df = spark.range(1).select(explode(pairs).alias("pair"))
    name = col("pair")[0]
    bigrams = array_distinct(_hash_bigrams(_normalise(col("pair")[1])))
    rows = templates_df.select(
        name.alias("license"), bigrams.alias("bigrams")
    ).collect()
    return [row.asDict() for row in rows if row.bigrams]


def _best_match_per_license(sorted_matches: Column) -> Column:
    def get_best_match(name: Column) -> Column:
        best = element_at(
            sorted_matches, array_position(sorted_matches["license"], name).cast("int")
        )
        return struct(name.alias("license"), (-best["order"]).alias("similarity"))

    return transform(array_distinct(sorted_matches["license"]), get_best_match)
