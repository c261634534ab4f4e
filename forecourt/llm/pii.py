"""PII detection and masking using only built-in Spark functions, with no shuffle.

For each PII type, a regex finds candidate spans, a validator such as a checksum confirms them, and
nearby context words raise or lower their score. Unambiguous types pass the default threshold in any
context; ambiguous ones need a supporting keyword.

These are column expressions, so other columns and duplicate rows have no effect. Null text has no spans
and stays null when masked. The patterns avoid catastrophic backtracking, so very long texts are safe.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.llm.expressions import let, prefix_scan

THRESHOLD = 0.5
CONTEXT_WEIGHT = 0.3
CHARS_BEFORE, CHARS_AFTER = 40, 20

# Context words indicating that a number identifies something other than a person.
NON_PII_CONTEXT_WORDS = "version|build|release|serial|order|invoice|tracking|isbn|sku|commande|facture|bestellung|pedido"
_CARD_WORDS = "card|credit|debit|visa|mastercard|amex|carte|karte|kreditkarte|tarjeta"
_PHONE_WORDS = "phone|telephone|tel|mobile|cell|call|fax|téléphone|tél|portable|telefon|teléfono|móvil"
_ADDRESS_WORDS = "ip|address|host|client|login|adresse|dirección"

_SIXTEEN_DIGITS = "(?:[0-9]{16}|[0-9]{4}(?:[ -][0-9]{4}){3})"
_HEX_GROUPS = "[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def luhn_valid(match: Column) -> Column:
    """Validate the Luhn checksum: after doubling every second digit from the right, the digit sum must end in 0."""
    reversed_digits = F.split(F.reverse(_extract_digits(match)), "").cast("array<int>")
    terms = F.transform(
        reversed_digits,
        lambda d, i: F.when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def iban_valid(match: Column) -> Column:
    """Validate an IBAN's length and mod-97 checksum (first four characters moved to the end, letters as 10 to 35)."""
    compact = F.replace(match, F.lit(" "))
    rotated = F.split(F.regexp_replace(compact, "^(.{4})(.*)$", "$2$1"), "")
    values = F.transform(rotated, lambda char: F.conv(char, 36, 10).cast("int"))
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )
    return F.length(compact).between(15, 34) & (remainder == 1)


def _card_valid(match: Column) -> Column:
    return F.when(_digit_count_validator(16, 19)(match), luhn_valid(match)).otherwise(
        False
    )


def _nir_valid(match: Column) -> Column:
    """Validate a French social security number (NIR): the check digits must equal 97 - (first 13 digits mod 97)."""
    digits = _extract_digits(match)
    return 97 - F.substring(digits, 1, 13).cast("long") % 97 == F.substring(
        digits, 14, 2
    ).cast("long")


def _ssn_valid(match: Column) -> Column:
    """Reject US Social Security numbers in ranges that are never issued."""
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


def _octets_valid(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one PII type.

    `pattern` is a Java regex whose leftmost matches are the candidates. A candidate that fails `validator`
    is dropped and no part of it is rescanned. `score` is the base score before context adjustment.
    `supporting_words` is a lowercase regex alternation. Every match must contain a digit, `@` or `:`,
    because texts without any of these are skipped.
    """

    kind: str
    pattern: str
    score: float
    supporting_words: str
    validator: Callable[[Column], Column] = F.isnotnull


CORE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "mail|email|contact|courriel|correo",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.85,
        _ADDRESS_WORDS,
        _octets_valid,
    ),
    Recogniser("card", "[0-9](?:[ -]?[0-9]){15,}+", 0.9, _CARD_WORDS, _card_valid),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.85,
        _PHONE_WORDS,
        _digit_count_validator(8, 15),
    ),
)

RECOGNISERS = (
    *CORE_RECOGNISERS,
    Recogniser(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        0.9,
        "iban|account|bank|transfer|compte|virement|konto|cuenta",
        iban_valid,
    ),
    # Card numbers that `card` misses: those with 13 to 15 digits, and those adjacent to another number.
    Recogniser(
        "pan",
        rf"(?=[2-6])(?<!\w)(?:(?<=[0-9][ -]){_SIXTEEN_DIGITS}|{_SIXTEEN_DIGITS}(?=[ -][0-9])"
        r"|3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{4,5}|4[0-9]{12})(?!\w)",
        0.6,
        _CARD_WORDS,
        luhn_valid,
    ),
    Recogniser(
        "nir",
        r"[12](?<!\w\w)(?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}(?!\w)",
        0.6,
        "nir|insee|sociale",
        _nir_valid,
    ),
    Recogniser(
        "ssn",
        r"[0-9](?<![\w-]\w)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        "ssn|social security",
        _ssn_valid,
    ),
    # Phone numbers without a country code.
    Recogniser(
        "tel",
        r"(?=[(0-9])(?<![\w+(])(?<![0-9)][ .-])\(?[0-9]{2,5}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?!\w)",
        0.3,
        _PHONE_WORDS,
        _digit_count_validator(7, 11),
    ),
    Recogniser(
        "ipv6",
        rf"(?<![\w:])(?:{_HEX_GROUPS}{{7}}|{_HEX_GROUPS}{{1,5}}::{_HEX_GROUPS}{{0,4}})(?![\w:])",
        0.6,
        _ADDRESS_WORDS,
    ),
)


def _keyword_pattern(keywords: str) -> Column:
    return F.lit(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")


def _find_candidates(text: Column, recogniser: Recogniser) -> Column:
    """Return a struct of regex `matches`, their `valid` flags and the `gaps` around them, or null if none match."""

    def build_candidates(matches: Column) -> Column:
        proposals = F.struct(
            F.lit(recogniser.kind).alias("kind"),
            F.lit(recogniser.score).alias("score"),
            _keyword_pattern(recogniser.supporting_words).alias("support"),
            matches.alias("matches"),
            F.transform(matches, recogniser.validator).alias("valid"),
            F.split(text, recogniser.pattern).alias("gaps"),
        )
        return F.when(F.size(matches) > 0, proposals)

    return let(
        F.regexp_extract_all(text, F.lit(recogniser.pattern), 0), build_candidates
    )


def _score_spans(proposals: Column) -> Column:
    """Return a scored span for each valid match and null for each invalid one.

    Spark does not return match offsets, so they are derived from the cumulative lengths of matches and gaps.
    """
    matches = proposals["matches"]
    gaps = proposals["gaps"]

    def build_span(match: Column, i: Column, end: Column) -> Column:
        context = F.concat_ws(
            " ",
            F.right(gaps[i], F.lit(CHARS_BEFORE)),
            F.left(gaps[i + 1], F.lit(CHARS_AFTER)),
        )
        has_pii_word = F.rlike(context, proposals["support"])
        has_non_pii_word = F.rlike(context, _keyword_pattern(NON_PII_CONTEXT_WORDS))
        context_score = has_pii_word.cast("int") - has_non_pii_word.cast("int")
        score = F.round(
            F.least(proposals["score"] + CONTEXT_WEIGHT * context_score, F.lit(1.0)), 4
        )
        fields = {
            "start": end - F.length(match),
            "end": end,
            "kind": proposals["kind"],
            "score": score,
        }
        return F.when(
            proposals["valid"][i],
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    segment_lengths = F.transform(
        matches, lambda match, i: F.length(gaps[i]) + F.length(match)
    )
    end_offsets = prefix_scan(segment_lengths, lambda acc, length: acc + length)
    return let(
        end_offsets,
        lambda ends: F.transform(
            matches, lambda match, i: build_span(match, i, ends[i])
        ),
    )


def find_spans(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = THRESHOLD,
) -> Column:
    """Return the PII spans scoring at least `threshold`, as an array of (`start`, `end`, `kind`, `score`).

    Offsets are zero-based code point positions and `end` is exclusive. Spans are ordered by
    recogniser, then by offset. Spans of different kinds may overlap.
    """
    proposals = F.array_compact(
        F.array(*(_find_candidates(text, recogniser) for recogniser in recognisers))
    )
    accepted = F.filter(
        F.flatten(F.transform(proposals, _score_spans)),
        lambda span: span["score"] >= threshold,
    )
    return F.when(text.rlike("[0-9@:]"), accepted).otherwise(F.array())


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as `[EMAIL]`. Overlapping spans merge and use the first span's kind."""

    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        # The decoder strips one leading byte order mark (BOM), so prepend one to preserve any BOM in the text.
        return F.decode(
            F.concat(
                F.lit(b"\0\0\xfe\xff"),
                F.substring(utf32, 4 * start + 1, 4 * (end - start)),
            ),
            "UTF-32",
        )

    def replace_spans(sorted_spans: Column, max_ends: Column, utf32: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.format_string("[%S]", span["kind"])
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_utf32(utf32, prev_end, span["start"]), placeholder),
            )

        tail = slice_utf32(utf32, F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), tail
        )

    def apply_mask(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, so it can be sliced by offset; UTF-8 would be scanned from the start for each slice.
        masked = let(
            prefix_scan(sorted_spans["end"], lambda acc, end: F.greatest(acc, end)),
            lambda max_ends: let(
                F.encode(text, "UTF-32"),
                lambda utf32: replace_spans(sorted_spans, max_ends, utf32),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, masked).otherwise(text)

    return let(F.sort_array(spans), apply_mask)
