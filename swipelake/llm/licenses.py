"""Licence detection using the Dice coefficient between the word bigrams of passages and templates.

Sets ``A`` and ``B`` can reach a coefficient ``t`` only if each is at least ``t / (2 - t)`` times as
large as the other, and if that fraction of ``A`` occurs in the template vocabulary. These two bounds
prune almost every comparison with no false negatives. The scan is a single projection of built-in
functions: it needs no shuffle, no join and no Python on the executors.
"""

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.llm.frames import text_or_empty
from swipelake.llm.license_templates import get_standard_templates
from swipelake.sources.literals import create_literal_df

# The templates are embedded in the query plan as a literal, so their size is limited.
MAX_TEMPLATE_CHARACTERS = 8_000_000

# Maximum gap in words within a candidate span, to allow for e.g. a copyright holder's name.
_MAX_GAP = 12
_SEPARATOR_PATTERN = r"[^a-z\n\p{L}\p{N}]+"
_COPYRIGHT_PATTERN = (
    r"^copyright (c )?\d{4}.*?(?=all rights reserved|licensed|released|$)"
)
_TEMPLATE_SCHEMA = (
    "license:string,wording:array<long>,bigrams:array<long>,buckets:array<array<long>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column listing the licences detected in each row's full text.

    Each entry has the ``license``, its Dice ``score``, and the number of ``shared`` bigrams. Entries
    are sorted by most shared bigrams, then highest score, then name. ``templates`` holds
    ``(name, text)`` pairs.

    Text is lowercased and stripped of punctuation and copyright statements. The passages compared
    are the full text, each line, and each span of template text regardless of line wrapping. A
    passage matches its most similar template if the score reaches ``threshold``.

    Each template is also compared with every sliding window of its own length that starts with one
    of its bigrams, which detects it next to another licence or inside a sentence. Where windows of
    similar templates overlap, the shared words count only towards the best match.

    A null or empty text gets an empty list. Identical texts get identical lists, an existing
    ``licenses`` column is replaced, and all other columns pass through.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    compiled = _compile_templates(
        docs.sparkSession, get_standard_templates() if templates is None else templates
    )
    vocabulary = sorted(
        {bigram for template in compiled for bigram in template["bigrams"]}
    )
    templates_literal = F.from_json(
        F.lit(json.dumps(compiled)), f"array<struct<{_TEMPLATE_SCHEMA}>>"
    )
    min_ratio = _min_overlap_ratio(threshold)

    def find_best_match(templates_col: Column, bigrams: Column) -> Column:
        size = F.size(bigrams)
        num_in_vocabulary = F.size(F.filter(bigrams, lambda x: x.isin(vocabulary)))
        candidates = F.filter(
            templates_col,
            lambda template: F.size(template.bigrams).between(
                size * min_ratio, size / min_ratio
            ),
        )
        scored = F.transform(
            candidates, lambda template: _score_template(bigrams, template)
        )
        return F.when(num_in_vocabulary >= size * min_ratio, F.array_min(scored))

    def match_tokenized_text(
        templates_col: Column, lines: Column, doc_bigrams: Column
    ) -> Column:
        def match_passages_and_windows(positions: Column) -> Column:
            doc_passages = F.concat(
                F.array(doc_bigrams), _find_candidate_spans(doc_bigrams, positions)
            )
            passages = F.concat(doc_passages, F.transform(lines, _hash_bigrams))
            passage_matches = F.transform(
                passages,
                lambda passage: _let(
                    F.array_distinct(passage), partial(find_best_match, templates_col)
                ),
            )
            window_matches = _match_windows(
                doc_bigrams, positions, templates_col, threshold
            )
            return F.concat(
                passage_matches,
                F.when(F.size(positions) > 0, window_matches).otherwise(F.array()),
            )

        hit_positions = F.transform(
            doc_bigrams, lambda x, i: F.when(x.isin(vocabulary), i + 1)
        )
        return _let(F.array_compact(hit_positions), match_passages_and_windows)

    def find_matches(templates_col: Column) -> Column:
        return _let(
            _tokenize_lines(text_or_empty()),
            lambda lines: _let(
                _hash_bigrams(F.flatten(lines)),
                partial(match_tokenized_text, templates_col, lines),
            ),
        )

    matches = F.filter(
        _let(templates_literal, find_matches),
        lambda match: match.found.score >= threshold,
    )
    return docs.withColumn("licenses", _best_match_per_license(matches))


def _min_overlap_ratio(threshold: float) -> float:
    """Return the minimum fraction of either set that two sets must share to reach ``threshold``."""
    return threshold / (2 - threshold) * (1 - 1e-9)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if a lambda references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _tokenize_lines(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    lines = F.split(F.regexp_replace(normalized, _SEPARATOR_PATTERN, " "), "\n")

    def tokenize_line(line: Column) -> Column:
        without_copyright = F.regexp_replace(F.ltrim(line), _COPYRIGHT_PATTERN, "")
        line = F.when(
            F.ltrim(line).startswith("copyright"), without_copyright
        ).otherwise(line)
        return F.array_remove(F.split(line, " "), "")

    return F.transform(lines, tokenize_line)


def _hash_bigrams(words: Column) -> Column:
    """Return the 64-bit hash of each pair of adjacent words."""

    def hash_pairs(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        return F.transform(
            next_tokens, lambda next_token, i: F.xxhash64(tokens[i], next_token)
        )

    return _let(words, hash_pairs)


def _find_candidate_spans(bigrams: Column, positions: Column) -> Column:
    """Return the maximal slices bounded by template bigram ``positions`` with no gap over the limit."""

    def exceeds_max_gap(position: Column, neighbour_index: Column) -> Column:
        return F.coalesce(
            F.abs(F.get(positions, neighbour_index) - position) > _MAX_GAP, F.lit(True)
        )

    starts = F.filter(positions, lambda position, i: exceeds_max_gap(position, i - 1))
    ends = F.filter(positions, lambda position, i: exceeds_max_gap(position, i + 1))
    return F.zip_with(
        starts, ends, lambda start, end: F.slice(bigrams, start, end - start + 1)
    )


def _match_windows(
    bigrams: Column, positions: Column, templates: Column, threshold: float
) -> Column:
    return _let(
        _find_candidate_windows(bigrams, positions, templates, threshold),
        lambda windows: _suppress_overlapping_matches(
            windows, bigrams, templates, threshold
        ),
    )


def _find_candidate_windows(
    bigrams: Column, positions: Column, templates: Column, threshold: float
) -> Column:
    """Return the template-sized windows that reach ``threshold``, best match first.

    A window is pruned before scoring if it has too few of the template's bigrams, or if it lacks
    the template bigram just before it, since the window that starts there is at least as good.
    """

    def find_template_windows(template: Column, template_index: Column) -> Column:
        length = F.size(template.wording)
        min_hits = F.ceil(
            F.size(template.bigrams) * _min_overlap_ratio(threshold)
        ).cast("int")

        def prune_starts(hit_positions: Column) -> Column:
            def should_score(start: Column, i: Column) -> Column:
                has_min_hits = F.coalesce(
                    F.get(hit_positions, i + min_hits - 1) < start + length,
                    F.lit(False),
                )
                prev_bigram = F.get(bigrams, start - 2)
                has_prev_bigram = F.array_contains(
                    F.slice(bigrams, start, length), prev_bigram
                )
                follows_hit = F.get(hit_positions, i - 1) == start - 1
                return has_min_hits & F.when(follows_hit, has_prev_bigram).otherwise(
                    True
                )

            return F.filter(hit_positions, should_score)

        def score_window(start: Column) -> Column:
            window = F.slice(bigrams, start, length)
            mismatch = _mismatch_score(window, template).alias("misfit")
            index_fields = start.alias("start"), template_index.alias("template")
            return _let(
                _let(
                    F.array_distinct(window),
                    lambda distinct: _score_template(distinct, template),
                ),
                lambda match: F.when(
                    match.found.score >= threshold,
                    F.struct(mismatch, match.alias("match"), *index_fields),
                ),
            )

        hit_positions = F.filter(
            positions,
            lambda position: _contains_bigram(template, bigrams[position - 1]),
        )
        windows = F.array_compact(
            F.transform(_let(hit_positions, prune_starts), score_window)
        )
        return F.when(F.size(positions) >= min_hits, windows)

    return F.sort_array(
        F.flatten(F.array_compact(F.transform(templates, find_template_windows)))
    )


def _contains_bigram(template: Column, bigram: Column) -> Column:
    bucket = F.pmod(bigram, F.size(template.buckets)).cast("int")
    return F.array_contains(template.buckets[bucket], bigram)


def _mismatch_score(window: Column, template: Column) -> Column:
    """Count the bigrams that differ between a window and a template, minus those that match.

    Bigrams match only within the same half. Otherwise a window spanning the end of one licence and
    the start of a similar one would score as well as either licence.
    """
    half_length = F.ceil(F.size(template.wording) / 2).cast("int")
    shared_per_half = (
        F.array_intersect(
            F.slice(window, start, half_length),
            F.slice(template.wording, start, half_length),
        )
        for start in (F.lit(1), half_length + 1)
    )
    num_shared = F.size(F.array_union(*shared_per_half))
    return F.size(F.array_distinct(window)) + F.size(template.bigrams) - 3 * num_shared


def _suppress_overlapping_matches(
    windows: Column, bigrams: Column, templates: Column, threshold: float
) -> Column:
    """Keep matches for licences that reach ``threshold`` without reusing a better window's words."""

    def try_accept_window(acc: Column, window: Column) -> Column:
        template = templates[window.template]
        window_bigrams = F.slice(bigrams, window.start, F.size(template.wording))

        def is_unused(i: Column) -> Column:
            return F.substring(acc.taken, window.start + i, 1) == F.lit(b"0")

        def get_mask_flag(bigram: Column, i: Column) -> Column:
            stays_unused = is_unused(i) & ~_contains_bigram(template, bigram)
            return F.when(stays_unused, "0").otherwise("1")

        shared = F.array_intersect(
            F.filter(window_bigrams, lambda _, i: is_unused(i)), template.bigrams
        )
        score = (
            2
            * F.size(shared)
            / (F.size(F.array_distinct(window_bigrams)) + F.size(template.bigrams))
        )
        mask = F.array_join(F.transform(window_bigrams, get_mask_flag), "").cast(
            "binary"
        )
        updated_acc = F.struct(
            F.overlay(acc.taken, mask, window.start).alias("taken"),
            F.array_union(acc.licenses, F.array(template.license)).alias("licenses"),
        )
        return F.when(score >= threshold, updated_acc).otherwise(acc)

    def get_accepted_matches(acc: Column) -> Column:
        return F.filter(
            windows.match,
            lambda match: F.array_contains(acc.licenses, match.found.license),
        )

    # ``taken`` is a mask with one byte per bigram of the text, set once an accepted window uses it.
    initial_acc = F.struct(
        F.repeat(F.lit("0"), F.size(bigrams)).cast("binary").alias("taken"),
        F.array().cast("array<string>").alias("licenses"),
    )
    return F.aggregate(windows, initial_acc, try_accept_window, get_accepted_matches)


def _score_template(bigrams: Column, template: Column) -> Column:
    """Compute the Dice score as a ``(distance, found)`` struct that sorts the best match first."""

    def build_match(num_shared: Column) -> Column:
        score = 2 * num_shared / (F.size(bigrams) + F.size(template.bigrams))
        fields = (
            template.license.alias("license"),
            score.alias("score"),
            num_shared.alias("shared"),
        )
        return F.struct((-score).alias("distance"), F.struct(*fields).alias("found"))

    return _let(F.size(F.array_intersect(bigrams, template.bigrams)), build_match)


def _best_match_per_license(matches: Column) -> Column:
    with_sort_key = F.transform(
        matches,
        lambda match: F.struct(
            (-match.found.shared).alias("lack"), match.alias("match")
        ),
    )
    return _let(
        F.sort_array(with_sort_key).match.found,
        lambda ranked: F.transform(
            F.array_distinct(ranked.license),
            lambda name: ranked[F.array_position(ranked.license, name).cast("int") - 1],
        ),
    )


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute each template's ordered and distinct bigrams, normalised the same way as documents."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates have over {MAX_TEMPLATE_CHARACTERS} characters."
        )
    records = [{"license": name, "text": text} for name, text in templates]
    ordered_bigrams = _hash_bigrams(F.flatten(_tokenize_lines(text_or_empty()))).alias(
        "wording"
    )
    compiled_df = create_literal_df(
        spark, records, "license string, text string"
    ).select("license", ordered_bigrams)
    compiled_df = compiled_df.withColumn("bigrams", F.array_distinct("wording"))
    non_empty = [template for template in compiled_df.collect() if template.bigrams]
    return [
        template.asDict() | {"buckets": _build_hash_buckets(template.bigrams)}
        for template in non_empty
    ]


def _build_hash_buckets(bigrams: list[int]) -> list[list[int]]:
    """Build a hash table, since Spark's array and map lookups are both linear scans."""
    buckets = [[] for _ in bigrams[::2]]
    for bigram in bigrams:
        buckets[bigram % len(buckets)].append(bigram)
    return buckets
