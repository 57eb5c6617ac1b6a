"""Detect benchmark items in documents, including copies with different numbers, names or units.

A text's template is its lowercased terms, with a typed placeholder (slot) for every number, unit and capitalised word.
Sliding windows (n-grams) of the template are hash-joined to those of the benchmark. Two more normalised forms are
matched the same way: the literal terms, which catch copies with different capitalisation, and the template with
consecutive slots of the same type merged, which lets "Mary Ann" match "Li" and "twenty five" match "3". Matching
windows with the same form and relative offset make up a passage. A passage counts only if its substitutions are
consistent: each value in the item maps to a single value throughout, and distinct names map to distinct names.

Slots alone would match any table or list, so a passage must contain a plain word. A partial match of an item also
requires a ``wordy`` window, in which at least half the terms are plain words. Beyond that, all windows count equally.

The corpus has one window per word, too many to shuffle, so a bounded-size Bloom filter prunes them before the join.
However large the benchmark, false positives only add shuffle volume and no match is lost.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
    iter_text_slices,
    hash_windows,
)
from tallyhouse.llm.frames import (
    stored,
    text_or_empty,
    use_small_batches,
    with_lookup_fields,
)
from tallyhouse.llm.tokens import hash_vocabulary, terms
from tallyhouse.operators.joins import broadcast_if_small, lookup, anti_join
from tallyhouse.session import run_with_metrics

WORD, NUMBER, UNIT, NAME, OPEN = range(5)
LITERAL, TEMPLATE, MERGED = range(3)

# English number words, and units of length, mass, volume, time and money.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
UNIT_SYMBOLS = "mm cm m km ft feet inches mph mg g kg lb lbs oz ml l sec min h hr hrs usd eur gbp percent".split()
UNIT_NOUNS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile
    gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint gallon
    second minute hour day week month year cent dollar euro degree""".split()
UNITS = [*UNIT_SYMBOLS, *UNIT_NOUNS, *(noun + "s" for noun in UNIT_NOUNS)]

# The Bloom filter uses 256 bits per benchmark window, capped at 32 MB.
FILTER_WORDS_PER_WINDOW = 4
MAX_FILTER_WORDS = 1 << 22

# Windows that occur more often than this in the benchmark are treated as common. The value does not affect results.
RARE_UP_TO = 32

WINDOW_KEY = ["window", "form"]
SLOTS_SCHEMA = "array<struct<kind:byte,value:long>>"
WINDOW_SCHEMA = f"window long, form byte, place int, n_places int, covered array<int>, slots {SLOTS_SCHEMA}"


class MatchConfig(NamedTuple):
    """Match thresholds: windows of ``window`` terms must cover at least ``min_terms`` of an item's terms, or all of them.

    An item shorter than ``window`` is a single window. Items with fewer than ``min_item_terms`` terms are too short to
    indicate contamination and are skipped.
    """

    window: int = 8
    min_terms: int = 13
    min_item_terms: int = 5


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted matching ``item_ids`` and their total ``n_matched_terms`` to each row.

    ``reparameterised`` indicates whether a matching passage has different slot values. These four columns overwrite
    existing columns with the same names. Case, punctuation and whitespace are ignored.

    Null or empty texts never match. Items with a null id are ignored, and duplicate items count once. Documents are
    matched on text alone, so duplicate rows and rows without an id are treated like any other. Texts are never
    truncated. Empty input returns no rows, and an empty benchmark flags nothing.
    """
    text = text_or_empty(text_column)
    join_keys = {"digest": F.xxhash64(text), "size": F.octet_length(text)}
    matches_df = _find_contained_items(
        documents.select(F.struct(*join_keys.values()), text),
        benchmark,
        matching,
        text,
        item_column,
    )
    per_text_df = matches_df.groupBy("owner").agg(
        F.sort_array(F.collect_set("item.id")).alias("item_ids"),
        F.sum("n_matched_terms").alias("n_matched_terms"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )
    per_text_df = per_text_df.select("owner.*", *per_text_df.columns[1:]).toDF(
        *join_keys, *per_text_df.columns[1:]
    )
    per_text_df, metrics = run_with_metrics(
        stored, per_text_df, pairs=F.sum(F.size("item_ids"))
    )

    def build_contamination_fields(match: Column) -> Column:
        return F.struct(
            match.isNotNull().alias("contaminated"),
            F.coalesce(match["item_ids"], F.array()).alias("item_ids"),
            F.coalesce(match["n_matched_terms"], F.lit(0)).alias("n_matched_terms"),
            F.coalesce(match["reparameterised"], F.lit(False)).alias("reparameterised"),
        )

    return with_lookup_fields(
        documents,
        broadcast_if_small(per_text_df, metrics["pairs"] or 0),
        join_keys,
        build_contamination_fields,
    )


def _find_contained_items(
    texts_df: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig,
    text: Column,
    item_column: str,
) -> DataFrame:
    """Return one row per pair of a text (keyed by ``owner``) and a benchmark ``item`` it contains."""
    item_key = F.struct(
        column(item_column).alias("id"), F.xxhash64(text).alias("version")
    )
    items_df = (
        benchmark.where(column(item_column).isNotNull())
        .select(item_key, text)
        .distinct()
    )
    item_windows_df = _extract_windows(
        items_df, partial(_select_item_windows, matching)
    )
    shapes = F.collect_set(F.struct("form", F.size("covered")))
    item_windows_df, metrics = run_with_metrics(
        stored, item_windows_df, windows=F.count("*"), shapes=shapes
    )
    bloom = _build_bloom_filter(item_windows_df, metrics["windows"])
    doc_windows_df = _extract_windows(
        texts_df,
        partial(_select_document_windows, sorted(map(tuple, metrics["shapes"])), bloom),
    )

    item_windows_df = item_windows_df.withColumnsRenamed(
        {"owner": "item", "place": "item_place", "slots": "item_slots"}
    )
    joined_df = _join_candidate_windows(
        doc_windows_df.drop("n_places", "covered"),
        item_windows_df,
        metrics["windows"],
        matching,
    )
    return _filter_by_coverage(
        _consistent_passages(joined_df), ["owner", "item"], matching
    )


def _join_candidate_windows(
    doc_windows_df: DataFrame,
    wanted: DataFrame,
    n_item_windows: int,
    matching: MatchConfig,
) -> DataFrame:
    """Join document windows to the matching benchmark windows (``wanted``) of each candidate item.

    A boilerplate phrase would pair every document that uses it with every item that does. To limit this fan-out, when
    an item's common windows cannot establish a match on their own, they are joined only to documents that also match
    one of its other windows. Slot-only windows, which have no plain word, are joined only where they extend a passage.
    """
    n_words = F.size("covered") - F.size("item_slots")
    wanted = wanted.withColumn("wordy", 2 * n_words >= F.size("covered"))
    slot_only_df = wanted.where(n_words == 0)
    seed_df = wanted.where(n_words > 0)
    common_keys_df = (
        seed_df.groupBy(*WINDOW_KEY).count().where(F.col("count") > RARE_UP_TO)
    )
    has_common = not common_keys_df.isEmpty()
    has_slot_only = not slot_only_df.isEmpty()
    if has_common or has_slot_only:
        doc_windows_df = stored(doc_windows_df.distinct())
    if has_common:
        common_windows_df = lookup(seed_df, common_keys_df, WINDOW_KEY, "left_semi")
        max_coverage = common_windows_df.unionByName(slot_only_df).groupBy(
            "item", "form", "n_places"
        )
        max_coverage = max_coverage.agg(
            _union_arrays("covered").alias("covered"), F.bool_or("wordy").alias("wordy")
        )
        matchable_items_df = _filter_by_coverage(
            max_coverage.withColumn("changed", F.lit(False)), ["item"], matching
        )
        deferred_df = stored(anti_join(common_windows_df, matchable_items_df, ["item"]))
        seed_df = anti_join(seed_df, deferred_df, ["item", "form", "item_place"])
    matches_df = doc_windows_df.join(
        broadcast_if_small(seed_df, n_item_windows), WINDOW_KEY
    )
    if has_common:
        candidates_df = (
            matches_df.select("owner", "item")
            .distinct()
            .join(broadcast_if_small(deferred_df, n_item_windows), "item")
        )
        matches_df = matches_df.unionByName(
            candidates_df.join(doc_windows_df, ["owner", *WINDOW_KEY])
        )
    return (
        _extend_matches(
            matches_df, doc_windows_df, broadcast_if_small(slot_only_df, n_item_windows)
        )
        if has_slot_only
        else matches_df
    )


def _extend_matches(
    matches_df: DataFrame, doc_windows_df: DataFrame, slot_only_df: DataFrame
) -> DataFrame:
    """Add the slot-only windows that match a document at the same relative offset as an existing match."""
    passages_df = matches_df.selectExpr(
        "owner", "item", "form", "place - item_place AS shift"
    ).distinct()
    candidates_df = passages_df.join(slot_only_df, ["item", "form"]).withColumn(
        "place", F.col("item_place") + F.col("shift")
    )
    return matches_df.unionByName(
        candidates_df.drop("shift").join(
            doc_windows_df, ["owner", "place", *WINDOW_KEY]
        )
    )


def _filter_by_coverage(
    passages_df: DataFrame, keys: list[str], matching: MatchConfig
) -> DataFrame:
    """Keep the groups whose passages together cover enough of an item, or all of it in one form.

    If no passage is ``wordy``, a single passage must cover the whole item.

    A copied list also matches itself at other offsets. A ``changed`` passage that is neither ``wordy`` nor a full match
    therefore marks its group as ``reparameterised`` only if some matched term is not covered by literal windows.
    """
    is_full_match = F.size("covered") == F.col("n_places")
    is_wordy = F.col("wordy")
    is_changed = F.col("changed")
    passages_df = passages_df.withColumns(
        {
            "suffices": is_full_match,
            "reparameterised": is_changed & (is_wordy | is_full_match),
        }
    )
    flag_aggs = [
        F.bool_or(name).alias(name)
        for name in ("wordy", "changed", "suffices", "reparameterised")
    ]
    per_form_df = passages_df.groupBy(*keys, "form", "n_places").agg(
        _union_arrays("covered").alias("covered"), *flag_aggs
    )
    coverage_df = per_form_df.groupBy(*keys).agg(
        F.size(_union_arrays("covered")).alias("n_matched_terms"),
        F.max(F.when(F.col("form") == LITERAL, F.size("covered")).otherwise(0)).alias(
            "n_literal_terms"
        ),
        F.bool_or(is_full_match).alias("is_whole"),
        *flag_aggs,
    )
    has_enough_coverage = F.col("is_whole") | (
        F.col("n_matched_terms") >= matching.min_terms
    )
    coverage_df = coverage_df.where(
        F.col("suffices") | (is_wordy & has_enough_coverage)
    )
    has_non_literal_terms = F.col("n_matched_terms") > F.col("n_literal_terms")
    return coverage_df.withColumn(
        "reparameterised",
        F.col("reparameterised") | (is_changed & has_non_literal_terms),
    )


def _consistent_passages(joined: DataFrame) -> DataFrame:
    """Group joined windows into passages with their ``covered`` item terms, dropping inconsistent substitutions."""
    substitutions_sql = "zip_with(item_slots, slots, (old, new) -> struct(old.kind, old.value AS old, new.value AS new))"
    passages_df = joined.groupBy(
        "owner", "item", "form", "n_places", F.col("place") - F.col("item_place")
    ).agg(
        _union_arrays("covered").alias("covered"),
        _union_arrays(
            f"filter({substitutions_sql}, slot -> slot.kind != {OPEN})"
        ).alias("replaced"),
        F.bool_or("wordy").alias("wordy"),
    )
    name_slots_sql = f"filter(replaced, slot -> slot.kind = {NAME})"
    consistent_df = passages_df.where(
        "size(array_distinct(replaced.old)) = size(replaced)"
    )
    consistent_df = consistent_df.where(
        f"size(array_distinct({name_slots_sql}.new)) = size({name_slots_sql})"
    )
    return consistent_df.withColumn(
        "changed", F.expr("exists(replaced, slot -> slot.old != slot.new)")
    )


def _union_arrays(array_sql: str) -> Column:
    """Collect a group's distinct array elements. Each group is one text-item pair, so item length bounds the size."""
    return F.array_distinct(F.flatten(F.collect_set(F.expr(array_sql))))


class _NormalisedTexts(NamedTuple):
    """Concatenated texts in one of the three normalised forms, delimited by the offsets in ``bounds``.

    Each position has a kind, a hash of its lowercased term, and that term's original index in ``terms``.
    """

    number: int
    kinds: np.ndarray
    values: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    term_bounds: np.ndarray

    def hashes(self, width: int) -> np.ndarray:
        """Return the hash of the window starting at each position."""
        return hash_windows(
            np.where(self.kinds == WORD, self.values, self.kinds.view(np.uint8)), width
        )

    def records(
        self, text_keys: pa.Array, width: int, starts: np.ndarray, hashes: np.ndarray
    ) -> dict:
        text_indices = np.searchsorted(self.bounds, starts, "right") - 1
        in_bounds = starts + width <= self.bounds[text_indices + 1]
        starts = starts[in_bounds]
        text_indices = text_indices[in_bounds]
        widths = np.full(len(starts), width, np.int32)
        positions = concat_ranges(starts, widths)
        is_slot = self.kinds[positions] != WORD
        slot_fields = [
            self.kinds[positions[is_slot]],
            self.values[positions[is_slot]].view(np.int64),
        ]
        slots = pa.StructArray.from_arrays(slot_fields, ["kind", "value"])
        covered_terms = self.terms[positions] - np.repeat(
            self.term_bounds[text_indices], width
        )
        return {
            "owner": text_keys.take(text_indices),
            "window": hashes[starts].view(np.int64),
            "form": np.full(len(starts), self.number, np.int8),
            "place": (starts - self.bounds[text_indices]).astype(np.int32),
            "n_places": np.diff(self.bounds)[text_indices].astype(np.int32),
            "covered": to_list_array(covered_terms.astype(np.int32), widths),
            "slots": to_list_array(
                slots,
                np.bincount(lengths_to_run_ids(widths)[is_slot], minlength=len(starts)),
            ),
        }


def _build_normalised_forms(texts: pa.Array) -> list[_NormalisedTexts]:
    """Build all three forms. A merged slot takes its last term's value, so "If Maria" and "Maria" are the same name."""
    tokens = terms(texts)
    # Uppercase first to case-fold letters that differ only in lower case, such as ß and ss.
    casefolded = pc.replace_substring(
        pc.utf8_lower(pc.utf8_upper(tokens.vocabulary)), "ß", "ss"
    )
    first_chars = pc.utf8_slice_codeunits(casefolded, 0, 1)
    is_number = pc.or_(
        pc.utf8_is_decimal(first_chars), pc.is_in(casefolded, pa.array(NUMBER_WORDS))
    )
    is_unit = pc.or_(
        pc.invert(pc.utf8_is_alpha(first_chars)), pc.is_in(casefolded, pa.array(UNITS))
    )
    kind_masks = [
        np.asarray(mask)
        for mask in (is_number, is_unit, pc.utf8_is_title(tokens.vocabulary))
    ]
    kinds = np.select(kind_masks, [NUMBER, UNIT, NAME], WORD).astype(np.int8)[
        tokens.codes
    ]
    term_hashes = hash_vocabulary(casefolded)[tokens.codes]
    term_indices = np.arange(len(kinds))
    bounds = lengths_to_offsets(tokens.counts)
    run_ends = np.flatnonzero(
        (kinds == WORD)
        | np.roll(run_start_mask(lengths_to_run_ids(tokens.counts), kinds), -1)
    )
    return [
        _NormalisedTexts(
            LITERAL,
            np.full_like(kinds, WORD),
            term_hashes,
            term_indices,
            bounds,
            bounds,
        ),
        _NormalisedTexts(TEMPLATE, kinds, term_hashes, term_indices, bounds, bounds),
        _NormalisedTexts(
            MERGED,
            kinds[run_ends],
            term_hashes[run_ends],
            run_ends,
            np.searchsorted(run_ends, bounds),
            bounds,
        ),
    ]


# One tuple per window shape: the form, the width, the selected start positions and the hashes at all positions.
WindowSelection = Iterator[tuple[_NormalisedTexts, int, np.ndarray, np.ndarray]]


def _extract_windows(
    texts_df: DataFrame,
    select_windows: Callable[[list[_NormalisedTexts]], WindowSelection],
) -> DataFrame:
    """Extract the selected windows from rows of a key (``owner``) and a text."""
    use_small_batches(texts_df.sparkSession)
    texts_df = texts_df.toDF("owner", "text")

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                for form, *selection in select_windows(
                    _build_normalised_forms(batch["text"][row_slice])
                ):
                    yield pa.record_batch(
                        form.records(batch["owner"][row_slice], *selection)
                    )

    return texts_df.mapInArrow(
        extract_from_batches,
        f"owner {texts_df.schema['owner'].dataType.simpleString()}, {WINDOW_SCHEMA}",
    )


def _select_item_windows(
    matching: MatchConfig, forms: list[_NormalisedTexts]
) -> WindowSelection:
    """Yield all windows of the benchmark items."""
    for form in forms:
        lengths = np.diff(form.bounds)
        widths = np.where(
            lengths < max(matching.min_item_terms, 1),
            0,
            np.minimum(lengths, matching.window),
        )
        marked_form = _mark_trailing_slots(form) if form.number == MERGED else form
        for width in np.unique(widths[widths > 0]).tolist():
            starts = concat_ranges(
                form.bounds[:-1][widths == width], lengths[widths == width] - width + 1
            )
            yield marked_form, width, starts, form.hashes(width)


def _mark_trailing_slots(items: _NormalisedTexts) -> _NormalisedTexts:
    """Mark items' trailing slots as ``OPEN``. In a document they merge with what follows, so their value is unknown."""
    kinds = items.kinds.copy()
    last_positions = items.bounds[items.bounds > 0] - 1
    kinds[last_positions[kinds[last_positions] != WORD]] = OPEN
    return items._replace(kinds=kinds)


def _select_document_windows(
    shapes: list[tuple[int, int]], bloom: np.ndarray, forms: list[_NormalisedTexts]
) -> WindowSelection:
    """Yield the windows of the given forms and widths that pass the Bloom filter."""
    for form_id, width in shapes:
        hashes = forms[form_id].hashes(width)
        bloom_words = bloom[(hashes >> np.uint64(12)) % np.uint64(len(bloom))]
        both_bits = (bloom_words >> (hashes & np.uint64(63))) & (
            bloom_words >> (hashes >> np.uint64(6) & np.uint64(63))
        )
        yield forms[form_id], width, np.flatnonzero(both_bits & np.uint64(1)), hashes


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each window sets two bits of one 64-bit word."""
    bloom = np.zeros(
        min(n_windows * FILTER_WORDS_PER_WINDOW + 1, MAX_FILTER_WORDS), np.int64
    )
    bitmask_sql = "bit_or(shiftleft(1L, int(window & 63)) | shiftleft(1L, int(shiftright(window, 6) & 63)))"
    bloom_words = (
        windows.groupBy(F.shiftrightunsigned("window", 12) % len(bloom))
        .agg(F.expr(bitmask_sql))
        .toArrow()
    )
    bloom[bloom_words[0].to_numpy()] = bloom_words[1].to_numpy()
    return bloom.view(np.uint64)
