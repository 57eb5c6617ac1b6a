"""High-confidence PII patterns, looser candidate patterns, and feature extraction for the candidates.

Quantifiers are possessive and matching begins only at the start of a character run, so no input can cause
catastrophic backtracking or recursion.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let, array_indices, prefix_scan

# Spans with the same start offset are sorted in this order.
PII_TYPES = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "account",
    "birth_date",
    "secret",
)

# Number of context characters before and after a candidate used for feature extraction.
CONTEXT_BEFORE, CONTEXT_AFTER = 32, 16

# Cue words that precede PII, precede non-PII numbers and codes, or follow quantities.
PII_CUES = {
    "email": ("email", "e-mail", "contact", "write to", "reach"),
    "ip": ("ip", "host", "client", "logged in from"),
    "card": ("card", "visa", "mastercard", "amex"),
    "phone": ("phone", "tel", "telephone", "call", "mobile", "cell", "fax", "whatsapp"),
    "national_id": ("ssn", "social security", "cpf", "passport", "tax id"),
    "account": ("iban", "account", "acct"),
    "birth_date": ("born", "birth", "dob", "birthday"),
    "secret": ("token", "secret", "password", "key", "bearer"),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "sku",
    "part",
    "serial",
    "version",
    "build",
    "commit",
    "checksum",
    "sha",
)
NON_PII_CUES += ("published", "updated", "total", "population", "ticket", "score")
QUANTITY_CUES = (
    "usd",
    "eur",
    "dollars",
    "euros",
    "people",
    "views",
    "bytes",
    "units",
    "km",
    "kg",
)


class Pattern(NamedTuple):
    """A regex, a cheap prefilter that must match any text the regex matches, and a validator for each match."""

    kind: str
    regex: str
    trigger: str = "digit"
    accepts: Callable[[Column], Column] = lambda _: F.lit(True)


PREFILTERS = {"digit": "[0-9]", "at": "@", "spelt_at": r"[\[({](?:at|AT)[\])}]"}


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (position % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _is_card_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(14, 19) & passes_luhn(
        extract_digits(value)
    )


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"

HIGH_CONFIDENCE_PATTERNS = (
    Pattern(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "at",
    ),
    Pattern(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", accepts=_is_ipv4_address
    ),
    Pattern("card", r"[0-9](?:[ -]?[0-9])++", accepts=_is_card_number),
    Pattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        accepts=lambda value: F.length(extract_digits(value)).between(10, 15),
    ),
)

_OBFUSCATED_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?| dot )"

CANDIDATE_PATTERNS = (
    Pattern(
        "email",
        rf"(?<![\w.+-])[\w.+-]++ ?{PREFILTERS['spelt_at']} ?[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
        "spelt_at",
    ),
    Pattern("ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])"),
    Pattern("card", r"\d(?<!\w\d)\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,4}(?!\w)"),
    Pattern("phone", r"[(+\d](?<![\w.-].)\d{1,4}+\)?(?:[ .-]\d{2,8}+){1,4}+(?!\w)"),
    Pattern("national_id", r"\d(?<!\w\d)\d\d(?:-\d\d-\d{4}|\.\d{3}\.\d{3}-\d\d)(?!\w)"),
    Pattern(
        "account", r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){3,7}+(?: ?\d{1,3})?(?!\w)"
    ),
    Pattern("account", r"\d(?<!\w\d)\d{6,11}+(?!\w)"),
    Pattern("birth_date", r"\d(?<!\w\d)\d{0,3}[./-]\d\d?[./-]\d{2,4}(?!\w)"),
    Pattern("secret", r"(?<![\w+-])(?=[A-Za-z_+-]*+\d)[\w+-]{20,}+"),
)


def find_matches(text: Column, patterns: Sequence[Pattern]) -> Column:
    """Return each pattern's leftmost matches that pass validation. Matches from different patterns may overlap.

    Each match has a ``kind`` index, a ``start``, ``end`` and ``value``, and the context ``before`` and ``after`` it.
    """

    def search(pattern: Pattern, flags: Column) -> Column:
        def build_result(values: Column) -> Column:
            result = F.struct(
                F.lit(PII_TYPES.index(pattern.kind)).alias("kind"),
                values.alias("values"),
                F.transform(values, pattern.accepts).alias("accepted"),
                F.split(text, pattern.regex).alias("between"),
            )
            return F.when(F.size(values) > 0, result)

        return F.when(
            flags[pattern.trigger],
            let(F.regexp_extract_all(text, F.lit(pattern.regex), 0), build_result),
        )

    prefilter_names = dict.fromkeys(pattern.trigger for pattern in patterns)
    prefilter_flags = F.struct(
        *(text.rlike(PREFILTERS[name]).alias(name) for name in prefilter_names)
    )
    results = let(
        prefilter_flags,
        lambda flags: F.array(*(search(pattern, flags) for pattern in patterns)),
    )
    return F.flatten(F.transform(F.array_compact(results), _compute_match_offsets))


def _compute_match_offsets(found: Column) -> Column:
    """Build one pattern's match structs, deriving offsets from the lengths of the matches and the gaps between them."""
    values, gaps = found["values"], found["between"]

    def build_match(ends: Column, i: Column) -> Column:
        return F.struct(
            found["kind"].alias("kind"),
            (ends[i + 1] - F.length(values[i])).alias("start"),
            ends[i + 1].alias("end"),
            values[i].alias("value"),
            F.right(gaps[i], F.lit(CONTEXT_BEFORE)).alias("before"),
            F.left(gaps[i + 1], F.lit(CONTEXT_AFTER)).alias("after"),
        )

    offset_deltas = F.transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    accepted_indices = F.filter(array_indices(values), lambda i: found["accepted"][i])
    return let(
        prefix_scan(offset_deltas),
        lambda ends: F.transform(accepted_indices, lambda i: build_match(ends, i)),
    )


def features(candidate: Column) -> Column:
    """Build an array of integer features describing a candidate's format and context."""
    value = candidate["value"]
    before = F.lower(candidate["before"])
    after = F.lower(candidate["after"])

    def count_matches(regex: str) -> Column:
        return F.regexp_count(value, F.lit(regex))

    def build_cue_regex(cues: tuple[str, ...]) -> str:
        return f"(?<![a-z])(?:{'|'.join(cues)})(?![a-z])"

    cue_flags = F.array(
        *(before.rlike(build_cue_regex(PII_CUES[kind])) for kind in PII_TYPES)
    )
    feature_columns = (
        candidate["kind"],
        F.length(value),
        count_matches("[0-9]"),
        count_matches("[a-z]"),
        count_matches("[A-Z]"),
        count_matches("[0-9A-Za-z]+"),
        _is_card_number(value),
        value.rlike(r"^[(+]|::"),
        value.rlike(r"^\d{3}([.-])\d{3}\1\d{4}$"),
        value.rlike(r"^\d{1,3}(?:[ .]\d{3})++$"),
        cue_flags[candidate["kind"]],
        F.array_contains(cue_flags, True),
        before.rlike(build_cue_regex(NON_PII_CUES)),
        before.rlike("[=:] ?[\"']?$"),
        after.rlike("^ ?" + build_cue_regex(QUANTITY_CUES)),
    )
    return F.array(*(feature.cast("int") for feature in feature_columns))
