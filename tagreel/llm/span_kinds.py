"""The kinds of personal data, each with the pattern that proposes its spans and the labelers that vote on them.

Patterns are Java regular expressions. Their repeats are possessive and start only where a run starts, so
they take linear time and no stack on texts of any length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from tagreel.llm.expressions import bind

# Each labeling function either emits its fixed vote, 1 (PII) or -1 (not PII), or abstains.
LABELERS = {
    "regex_for": 1,
    "regex_against": -1,
    "gazetteer_for": 1,
    "gazetteer_against": -1,
    "context_for": 1,
    "context_against": -1,
}

# Context keywords indicating that the following number or code is a technical identifier, not PII.
TECHNICAL = "build checksum commit digest doi hash invoice isbn md5 order serial sha sha1 sha256 sku uuid version"


@dataclass(frozen=True)
class SpanKind:
    """Detection rules for one PII span type. Word lists are whitespace-separated and case-insensitive.

    The regex labelers vote on the result of ``is_well_formed`` and abstain if it is null. The gazetteer labelers
    vote if the span matches the ``entry_at`` template with an entry of ``listed`` or ``harmless`` in place of ``{}``.
    The context labelers vote if one of ``cues`` or ``counter_cues`` directly precedes the span. If ``certain``
    is set, a well-formed span is PII regardless of the votes.
    """

    name: str
    pattern: str
    is_well_formed: Callable[[Column], Column]
    listed: str = ""
    harmless: str = ""
    entry_at: str = "^{}"
    cues: str = ""
    counter_cues: str = TECHNICAL
    certain: bool = False

    def votes(
        self, span: Column, well_formed: Column, left_context: Column
    ) -> list[Column]:
        """Return one boolean column per entry in ``LABELERS``, indicating whether it votes on the span."""

        def matches_any(text: Column, words: str, template: str) -> Column:
            entries = "|".join(rf"\Q{word}\E" for word in words.split())
            return (
                text.rlike("(?iuU)" + template.replace("{}", f"(?:{entries})"))
                if words
                else lit(False)
            )

        cue_template = r"(?<![\p{L}\p{N}]){}(?:[\W_]{1,3}(?:address|at|is|me|no|number|us)){0,2}[\W_]{1,5}\z"
        gazetteer_votes = (
            matches_any(span, words, self.entry_at)
            for words in (self.listed, self.harmless)
        )
        context_votes = (
            matches_any(left_context, words, cue_template)
            for words in (self.cues, self.counter_cues)
        )
        return [well_formed, ~well_formed, *gazetteer_votes, *context_votes]


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]+", "")


def _is_ip_address(span: Column) -> Column:
    """Check that every octet is at most 255, ignoring leading zeros."""
    return forall(
        split(span, r"\."),
        lambda octet: octet.rlike(r"^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_card_number(span: Column) -> Column:
    """Check that the span has 12 to 19 digits and a valid Luhn checksum."""

    def passes_luhn(digits: Column) -> Column:
        values = transform(
            split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (i % 2 + 1)
        )
        total = aggregate(
            values,
            lit(0),
            lambda acc, value: acc + value % 10 + (value / 10).cast("int"),
        )
        return when(length(digits).between(12, 19), total % 10 == 0).otherwise(False)

    return bind(_extract_digits(span), passes_luhn)


def _is_iban(span: Column) -> Column:
    """Validate the IBAN checksum: with the first four characters moved to the end, the value mod 97 must be 1."""

    def update_mod97(acc: Column, character: Column) -> Column:
        code = F.ascii(character)
        return (
            when(code >= ord("A"), acc * 100 + code - ord("A") + 10).otherwise(
                acc * 10 + code - ord("0")
            )
            % 97
        )

    rearranged = regexp_replace(replace(span, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rearranged, ""), lit(0), update_mod97) == 1


def _looks_random(span: Column) -> Column:
    """Return false for repeated filler, true for a long mix of digits and both cases, else null (may be a digest)."""
    is_mixed = span.rlike(
        r"^(?=.{24})(?=[^a-z]*[a-z])(?=[^A-Z]*[A-Z])(?:[^0-9]++[0-9]++){3}"
    )
    return when(span.rlike(r"(.)\1{7}"), False).when(is_mixed, True)


def _abstain(span: Column) -> Column:
    return lit(None).cast("boolean")


_NAME_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_STREET_WORDS = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street Way"
)

BASE_KINDS = (
    SpanKind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda span: lit(True),
        listed="@aol. @gmail. @gmx. @hotmail. @icloud. @outlook. @proton. @yahoo.",
        harmless="info@ no-reply@ noreply@ postmaster@ sales@ support@ webmaster@",
        entry_at="{}",
        cues="cc contact e-mail email from mail mailto",
        certain=True,
    ),
    SpanKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip_address,
        harmless="0. 10. 127. 192.168. 255.",
        cues="client host ip login server",
        certain=True,
    ),
    SpanKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        harmless="4111111111111111 4242424242424242 5555555555554444",
        cues="amex card mastercard visa",
        certain=True,
    ),
    SpanKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: length(_extract_digits(span)).between(9, 15),
        cues="call cell fax mobile phone tel telephone",
        certain=True,
    ),
)

KINDS = (
    *BASE_KINDS,
    SpanKind(
        "local_phone",
        r"(?=[(0-9])(?<![0-9A-Za-z+])(?<![0-9][ .-])"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        lambda span: span.rlike(r"^\(?[2-9][0-9]{2}[^0-9]+[2-9]"),
        harmless="800 833 844 855 866 877 888",
        entry_at=r"^\(?{}",
        cues="call cell fax mobile phone tel telephone",
    ),
    SpanKind(
        "ssn",
        r"[0-9](?<![0-9A-Za-z-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        lambda span: span.rlike(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
        harmless="123-45-6789",
        cues="security ssn taxpayer",
    ),
    SpanKind(
        "iban",
        r"[A-Z](?<![0-9A-Za-z][A-Z])[A-Z][0-9]{2}(?: ?[0-9A-Z]{4}){2,7}+(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
        _is_iban,
        cues="account iban konto",
    ),
    SpanKind(
        "secret",
        r"(?<![\w.@+/-])(?=[\w+/-]{12})(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]++(?!\.?[\w@])",
        _looks_random,
        listed="AIza AKIA ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-",
        harmless="changeme dummy example placeholder sample test your",
        cues="apikey auth bearer credential key passwd password pwd secret token",
    ),
    SpanKind(
        "name",
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!(?:Dear|Dr|Frau|Herr|Mr|Mrs|Ms|Prof) )"
        rf"{_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN}){{1,2}}+",
        _abstain,
        # Common given names, followed by words that start place and organization names.
        listed="""
            Ahmed Alice Andrew Anna Antonio Barbara Carlos Carmen Charles Daniel David Elizabeth Emily Emma Fatima
            François Hans James Jane Javier Jean Jennifer John José Joseph Juan Julia Karen Klaus Laura Linda Maria
            María Marie Mary Michael Mohammed Olivia Patricia Paul Peter Pierre Richard Robert Sarah Sophie Stefan
            Susan Thomas Ursula William Wolfgang
        """,
        harmless="East Fort Lake Mount National New North Saint San Santa South United University West",
        entry_at="(?:^| ){} ",
        cues="author dear dr frau herr mr mrs ms name patient prof regards signed sincerely",
        counter_cues="city company product river street title",
    ),
    SpanKind(
        "address",
        rf"[0-9](?<![\w.-][0-9])[0-9]{{0,4}}+(?: {_NAME_WORD_PATTERN}){{1,3}} (?:{'|'.join(_STREET_WORDS.split())})(?!\p{{L}})",
        _abstain,
        listed="Avenue Ave Boulevard Blvd Lane Road Rd Street",
        entry_at=" {}$",
        cues="address lives resides ship",
    ),
)
