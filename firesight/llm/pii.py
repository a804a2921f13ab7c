"""Finding personal data: patterns propose, checksums confirm, context scores.

Everything is built from SQL functions.  A pattern's matches and the text
between them give each match's place, in code points; validators then drop what
has the form but not the sums, and words just before a match raise its score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL = "[A-Za-z0-9._%+-]"
# A match starts where the last one ended or where no character before it could
# belong to it, so a long run is tried once and not from each of its characters.
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Countries by the length of their account numbers.  With it, a match ends where the
# number does, whatever word or number comes next.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
IBAN = r"\b(?=[A-Z]{2}[0-9]{2})(?:%s)\b" % "|".join(
    rf"(?:{'|'.join(names.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, names in IBAN_COUNTRIES.items())
LOCAL_PHONE = r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"

# A number of up to 255, with any leading zeros.
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

NEAR_CHARS = 40
BASE_SCORE, CHECKED, IN_CONTEXT = 0.5, 0.3, 0.2


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _octets(value: Column) -> Column:
    return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")


def _luhn(value: Column) -> Column:
    """14 to 19 digits whose Luhn sum is a multiple of 10."""
    digits = F.split(F.reverse(_digits(value)), "")

    def part(digit, i):
        n = digit.cast("int") * (1 + i % 2)
        return n - F.when(n > 9, 9).otherwise(0)

    total = F.aggregate(F.transform(digits, part), F.lit(0), lambda a, n: a + F.coalesce(n, F.lit(0)))
    return F.length(_digits(value)).between(14, 19) & (total % 10 == 0)


def _mod_97(value: Column) -> Column:
    """An account number whose remainder by 97 is 1, its letters read as 10 to 35."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.split(F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4)), "")

    def step(rest, char):
        number = F.when(char.rlike("[0-9]"), F.ascii(char) - 48).otherwise(F.ascii(char) - 55)
        return F.when(char == "", rest).otherwise((rest * F.when(number > 9, 100).otherwise(10) + number) % 97)

    return F.aggregate(turned, F.lit(0), step) == 1


def _phone_digits(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    needs: str              # texts without a match for it are not searched
    valid: object           # value -> boolean column
    checked: bool           # the validator is a checksum
    context: str            # words that make the find more likely
    least: float = 0.0      # score that a find needs


BASE = (
    Kind("email", EMAIL, "@", lambda v: F.lit(True), False, "mail|contact|write"),
    Kind("ip", IP, r"[0-9]\.[0-9]", _octets, False, r"\bip\b|address|host|server"),
    Kind("card", CARD, "[0-9]", _luhn, True, "card|visa|master|amex|credit|pay"),
    Kind("phone", PHONE, r"\+[0-9]", _phone_digits, False, "phone|tel|call|mobile|fax"),
)
ADDED = (
    Kind("iban", IBAN, "[A-Z]{2}[0-9]{2}", _mod_97, True, "iban|account|bank|konto"),
    Kind("local_phone", LOCAL_PHONE, r"[0-9]{3}[ .-][0-9]{4}", lambda v: F.lit(True), False,
         "phone|tel|call|mobile|fax", BASE_SCORE + IN_CONTEXT),
)


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _runs(items: Column) -> Column:
    """``items`` cut into runs, about as many as each run is long.

    Adding to an array copies it, so arrays are built run by run: the work then
    grows little faster than the number of items."""
    width = F.greatest(F.ceil(F.sqrt(F.size(items))), F.lit(1)).cast("int")
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), width), lambda _: F.size(items) > 0)
    return F.transform(starts, lambda start: F.slice(items, start, width))


def _placed(pairs: Column) -> Column:
    """Valid matches with their places, from all matches with the text before each."""
    runs = F.transform(_runs(pairs), lambda run: F.struct(run.alias("pairs"), F.aggregate(
        run, F.lit(0), lambda n, pair: n + F.length(pair["gap"]) + F.length(pair["value"])).alias("length")))
    no_runs = F.array().cast("array<struct<at:int,pairs:array<struct<value:string,gap:string,valid:boolean>>>>")
    no_finds = F.array().cast("array<struct<start:int,end:int,value:string,near:string>>")

    def place_run(seen, run):
        placed = F.struct(seen["at"].alias("at"), run["pairs"].alias("pairs"))
        return F.struct((seen["at"] + run["length"]).alias("at"),
                        F.concat(seen["runs"], F.array(placed)).alias("runs"))

    def place(seen, pair):
        start = seen["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        find = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        F.right(pair["gap"], F.lit(NEAR_CHARS)).alias("near"))
        return F.struct(end.alias("at"), F.when(pair["valid"], F.concat(seen["finds"], F.array(find)))
                        .otherwise(seen["finds"]).alias("finds"))

    runs = F.aggregate(runs, F.struct(F.lit(0).alias("at"), no_runs.alias("runs")), place_run, lambda seen: seen["runs"])
    return F.flatten(F.transform(runs, lambda run: F.aggregate(
        run["pairs"], F.struct(run["at"].alias("at"), no_finds.alias("finds")), place, lambda seen: seen["finds"])))


def _finds(kind: Kind, order: int, text: Column) -> Column:
    """All valid matches of a kind, as structs sorted by place."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.zip_with(matches, F.split(text, kind.pattern), lambda value, gap: F.struct(
        value.alias("value"), gap.alias("gap"), kind.valid(value).alias("valid")))
    # The text after the last match has no match of its own.
    placed = _with(F.filter(pairs, lambda pair: pair["value"].isNotNull()), _placed)
    sure = BASE_SCORE + (CHECKED if kind.checked else 0.0)

    def scored(find):
        near = F.lower(find["near"]).rlike(kind.context)
        return F.struct(find["start"].alias("start"), F.lit(order).alias("order"), find["end"].alias("end"),
                        F.lit(kind.name).alias("kind"), F.when(near, sure + IN_CONTEXT).otherwise(sure).alias("score"))

    kept = F.transform(placed, scored)
    kept = F.filter(kept, lambda find: find["score"] >= kind.least) if kind.least else kept
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>")
    return F.when(text.rlike(kind.needs), kept).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` and ``finds``: arrays of structs (``start``,
    ``order``, ``end``, ``kind``, ``score``), sorted by start, then kind.

    ``base`` holds e-mail and IP addresses, card numbers and international phone
    numbers; matches of a kind do not overlap, and one that fails its validator
    is dropped without another try inside it.  ``finds`` adds bank accounts and,
    if a word before them speaks of phones, local phone numbers, unless they lie
    in a base find.  Places are code points, the end exclusive.  Null and empty
    texts hold nothing.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.drop("base", "finds").withColumn(
        "base", F.array_sort(F.concat(*[_finds(k, i, text) for i, k in enumerate(BASE)])))
    more = F.concat(*[_finds(k, i, text) for i, k in enumerate(ADDED, len(BASE))])
    runs = F.transform(_runs(F.col("base")), lambda run: F.struct(
        run[0]["start"].alias("start"), F.array_max(F.transform(run, lambda b: b["end"])).alias("end"), run.alias("finds")))

    def meets(find):
        return lambda other: (other["start"] < find["end"]) & (find["start"] < other["end"])

    apart = _with(runs, lambda runs: F.filter(more, lambda m: ~F.exists(
        runs, lambda run: meets(m)(run) & F.exists(run["finds"], meets(m)))))
    return docs.withColumn("finds", F.array_sort(F.concat("base", apart)))


def span_list(finds: str) -> Column:
    """Finds as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(finds, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
