"""Detect personal data (PII) using regex matching, validation and context-based scoring."""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from perigee.llm.spans import replace_spans
from perigee.llm.texts import map_text_batches
from perigee.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3
# Words suggesting that a nearby number is not a personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "version build release order invoice isbn serial sku tracking".split()
)


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value) not in ipaddress.IPv6Network("::/8")
    except ValueError:
        return False


def is_card(value: str) -> bool:
    """Return whether `value` has 14 to 19 digits and passes the Luhn check."""
    digits = _digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def is_phone(value: str) -> bool:
    return 10 <= len(_digits(value)) <= 15


def is_iban(value: str) -> bool:
    """Return whether `value` has a valid IBAN length and passes the mod-97 check."""
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(value: str) -> bool:
    """Return whether a nine-digit value passes the 3-7-1 checksum for ABA routing numbers."""
    checksum = sum(
        weight * digit for weight, digit in zip((3, 7, 1) * 3, _digits(value))
    )
    return checksum > 0 and checksum % 10 == 0


def is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recogniser:
    """A detector for one kind of personal data.

    `trigger` is a cheap RE2 pattern used to prefilter texts, and must match within every `pattern`
    match. A validated match gets the base `score`, boosted if a `context` word appears nearby.
    If `certain` is set, matches are reported regardless of score or overlap.
    """

    kind: str
    trigger: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    context: str
    certain: bool = False

    def find(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        for match in regex.finditer(self.pattern, text):
            if self.confirm(match[0]):
                yield self.kind, *match.span(), self._score_in_context(
                    text, *match.span()
                )

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        left_context = text[max(start - CONTEXT_CHARACTERS, 0) : start]
        nearby_words = set(
            re.findall(
                r"\w+", f"{left_context} {text[end : end + CONTEXT_CHARACTERS]}".lower()
            )
        )
        evidence = bool(nearby_words.intersection(self.context.split())) - bool(
            nearby_words & NEGATIVE_CONTEXT_WORDS
        )
        return min(round(self.score + CONTEXT_WEIGHT * evidence, 6), 1.0)


# The `email` and `ip` lookbehinds do not affect the matches; they keep the search linear on long words.
RECOGNISERS = (
    Recogniser(
        "email",
        trigger="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        confirm=bool,
        score=0.85,
        context="mail email contact write courriel correo",
        certain=True,
    ),
    Recogniser(
        "ip",
        trigger=r"\.[0-9]+\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirm=is_ipv4,
        score=0.6,
        context="ip address host server client login",
        certain=True,
    ),
    Recogniser(
        "card",
        trigger="([0-9][ -]?){14}",
        pattern=r"[0-9](?:[ -]?[0-9]++)+",
        confirm=is_card,
        score=0.7,
        context="card credit debit visa mastercard karte carte tarjeta",
        certain=True,
    ),
    Recogniser(
        "phone",
        trigger=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=is_phone,
        score=0.65,
        context="phone tel call mobile fax telefon téléphone teléfono",
        certain=True,
    ),
    Recogniser(
        "iban",
        trigger="[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        confirm=is_iban,
        score=0.8,
        context="iban account bank transfer konto compte cuenta",
    ),
    Recogniser(
        "ipv6",
        trigger=":[0-9A-Fa-f]*:",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?![\w:])",
        confirm=is_ipv6,
        score=0.6,
        context="ip ipv6 address host server client login",
    ),
    Recogniser(
        "ssn",
        trigger="-[0-9]{2}-[0-9]{4}",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=is_social_security_number,
        score=0.5,
        context="ssn social security taxpayer",
    ),
    Recogniser(
        "routing_number",
        trigger="[0-9]{9}",
        pattern=r"\b[0-9]{9}\b",
        confirm=is_routing_number,
        score=0.3,
        context="routing aba bank wire",
    ),
    Recogniser(
        "national_phone",
        trigger="[0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?<![\w+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        confirm=is_phone,
        score=0.4,
        context="phone tel call mobile fax telefon téléphone teléfono",
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Add `spans` with each match's kind, start and exclusive end in code points, and score.

    Matches of one kind are leftmost and non-overlapping; substrings of a match that fails validation
    are not retried. Unless its kind is `certain`, a match must reach `min_score` and not overlap a
    span from an earlier recogniser. Spans are sorted by start, then by recogniser order.

    Rows are processed independently, without a shuffle. A null or empty text has no spans.
    """
    detect_spans = partial(
        _find_spans_batch, recognisers=recognisers, min_score=min_score
    )
    return docs.withColumn("spans", map_text_batches(detect_spans, SPANS_SCHEMA))


def redact(docs: DataFrame) -> DataFrame:
    """Replace the `spans` in `text` with their kind, e.g. `<email>`. A null text becomes empty."""
    return docs.withColumn("text", replace_spans(col("spans"), "<{kind}>"))


def _find_spans_batch(
    texts: list[bytes], recognisers: Sequence[Recogniser], min_score: float
) -> list[list[tuple]]:
    trigger_pattern = "|".join(recogniser.trigger for recogniser in recognisers)
    trigger_mask = pc.match_substring_regex(
        pa.array(texts, pa.binary()), trigger_pattern
    ).to_pylist()
    return [
        _find_spans(text.decode(), recognisers, min_score) if is_triggered else []
        for text, is_triggered in zip(texts, trigger_mask)
    ]


def _find_spans(
    text: str, recognisers: Sequence[Recogniser], min_score: float
) -> list[tuple]:
    spans, covered_mask = [], bytearray(len(text))
    for recogniser in recognisers:
        for kind, start, end, score in recogniser.find(text):
            if recogniser.certain or (
                score >= min_score and not any(covered_mask[start:end])
            ):
                spans.append((kind, start, end, score))
                covered_mask[start:end] = b"\x01" * (end - start)
    return sorted(spans, key=lambda span: span[1])
