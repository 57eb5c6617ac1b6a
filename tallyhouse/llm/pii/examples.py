"""Generate labelled sentences to train the span classifier without annotated data. All values are synthetic."""

import json
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let, span, string_array_literal
from tallyhouse.llm.pii.patterns import (
    NON_PII_CUES,
    PII_CUES,
    QUANTITY_CUES,
    extract_digits,
    passes_luhn,
)

# Character set for each format placeholder. A trailing ! is a valid Luhn check digit; a trailing ~ is an invalid one.
PLACEHOLDER_CHARSETS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "?": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "*": "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
}

# Formats that are PII unless a cue word indicates otherwise.
UNAMBIGUOUS_FORMATS = {
    "email": (
        "?????.???? [at] ?????? [dot] com",
        "????##(at)?????.org",
        "?????? {AT} ???? dot net",
    ),
    "ip": ("2001:%%%%:%%%%:%%%:%%%%:%%:%%%%:%%%%", "fe80::%%%%:%%%%:%%%%"),
    "card": (
        "4### #### #### ###!",
        "5##############!",
        "4###-####-####-###!",
        "3#############!",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "(##) #####-####",
        "+## ## ### ##",
    ),
    "national_id": ("###-##-####", "###.###.###-##"),
    "account": ("^^## #### #### #### #### ##", "^^##^^^^##############"),
}

# Formats that are PII only when preceded by a PII cue word.
AMBIGUOUS_FORMATS = {
    "phone": (
        "###-####",
        "0## #### ####",
        "0# ## ## ## ##",
        "##########",
        "### ### ###",
    ),
    "national_id": ("#########", "###########"),
    "account": ("########", "############"),
    "birth_date": ("1#/0#/19##", "19##-0#-2#", "2#.1#.19##"),
    "secret": ("%" * 32, "%" * 40, "%" * 64, "*" * 24, "??_????_" + "*" * 32),
}

# Formats that are never PII: times, ranges, amounts, versions, ISBNs and long codes.
NON_PII_FORMATS = (
    "1#:3#:##",
    "19##-20##",
    "##.##",
    "###.####",
    "## ### ###",
    "##.##.####",
    "978##########",
    "#" * 24,
)
NON_PII_FORMATS += (
    "#" * 15 + "~",
    "#### #### #### ###~",
    "????-??????-??-???????-20##",
)

PREFIXES = ("", "It reads ", "and then ", "As noted above, ", "The rest follows.\n")
CUE_SEPARATORS = (" ", ": ", " is ", " = ", ' = "', "=", " number ", " on ")
SUFFIXES = ("", ".", " and so on", ", as agreed", '"', "\nMore below.")


class ExampleTemplate(NamedTuple):
    """A value format, the cue words that can precede it, its PII label, and whether a unit follows it."""

    shape: str
    cues: tuple[str, ...]
    personal: bool
    before_unit: bool = False


def synthetic_examples(
    spark: SparkSession, n_rows: int = 10_000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and PII ``spans``, combining the formats with PII cues, non-PII cues and no cue."""

    def random_choice(options: Column, salt: Column | str) -> Column:
        hash_value = F.xxhash64("id", F.lit(seed), F.lit(salt))
        return let(
            options,
            lambda choices: choices[F.pmod(hash_value, F.size(choices)).cast("int")],
        )

    def fill_placeholder(symbol: Column, position: Column) -> Column:
        charsets = F.map_from_arrays(
            string_array_literal(PLACEHOLDER_CHARSETS),
            string_array_literal(PLACEHOLDER_CHARSETS.values()),
        )
        return F.coalesce(
            random_choice(F.split(charsets[symbol], ""), position), symbol
        )

    def with_check_digit(value: Column) -> Column:
        payload = F.left(value, F.length(value) - 1)
        options = F.transform(
            string_array_literal(PLACEHOLDER_CHARSETS["#"]),
            lambda digit: F.concat(payload, digit),
        )
        matching = F.filter(
            options,
            lambda option: passes_luhn(extract_digits(option)) == value.endswith("!"),
        )
        return F.when(value.rlike("[!~]$"), matching[0]).otherwise(value)

    templates = [template._asdict() for template in _generate_templates()]
    schema = "array<struct<shape:string,cues:array<string>,personal:boolean,before_unit:boolean>>"
    template = F.from_json(F.lit(json.dumps(templates)), schema)[
        (F.col("id") % len(templates)).cast("int")
    ]
    cue = random_choice(F.col("cues"), "cue")
    cue_prefix = F.when(
        cue != "",
        F.concat(cue, random_choice(string_array_literal(CUE_SEPARATORS), "link")),
    )
    unit = F.when(
        F.col("before_unit"),
        F.concat(
            F.lit(" "), random_choice(string_array_literal(QUANTITY_CUES), "unit")
        ),
    )
    parts_df = spark.range(n_rows).select("id", F.inline(F.array(template)))
    parts_df = parts_df.select(
        F.concat_ws(
            "", random_choice(string_array_literal(PREFIXES), "opening"), cue_prefix
        ).alias("before"),
        let(
            F.concat_ws("", F.transform(F.split("shape", ""), fill_placeholder)),
            with_check_digit,
        ).alias("value"),
        F.concat_ws(
            "", unit, random_choice(string_array_literal(SUFFIXES), "ending")
        ).alias("after"),
        "personal",
    )
    value_spans = F.array(
        span(F.length("before"), F.length("before") + F.length("value"))
    )
    example = F.struct(
        F.concat("before", "value", "after"),
        F.filter(value_spans, lambda _: F.col("personal")),
    )
    return parts_df.select(F.inline(F.array(example))).toDF("text", "spans")


def _generate_templates() -> Iterator[ExampleTemplate]:
    yield from (
        ExampleTemplate(fmt, ("", *NON_PII_CUES), False) for fmt in NON_PII_FORMATS
    )
    yield from (ExampleTemplate(fmt, ("",), False) for fmt in NON_PII_FORMATS)
    for formats, is_pii_without_cue in (
        (UNAMBIGUOUS_FORMATS, True),
        (AMBIGUOUS_FORMATS, False),
    ):
        for kind in formats:
            for fmt in formats[kind]:
                yield from (
                    ExampleTemplate(fmt, PII_CUES[kind], True),
                    ExampleTemplate(fmt, ("",), is_pii_without_cue),
                )
                if kind not in ("email", "ip", "card"):
                    yield from (
                        ExampleTemplate(fmt, NON_PII_CUES, False),
                        ExampleTemplate(fmt, ("",), False, before_unit=True),
                    )
