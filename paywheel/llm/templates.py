"""Convert text to templates with typed placeholders for numbers, units and names, using only Spark built-ins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholder ids. All other tokens are represented in a template by their 64-bit hash.
NUMBER, UNIT, NAME = 1, 2, 3

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, money and other measures. Only treated as units when they follow a number.
UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards
    mile miles mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups gallon gallons
    ms s second seconds min minute minutes h hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen percent degree degrees mph kph watt watts volt volts
""".split()
# Symbols treated as units in any position.
UNIT_SIGNS = "%$€£¥"

_LETTER = r"[\p{L}\p{M}]"
_CAPITALISED = rf"\p{{Lu}}\p{{M}}*+\p{{Ll}}{_LETTER}*+"
# Exactly two or three consecutive capitalised words. Longer sequences are assumed to be headings.
_FULL_NAME = (
    rf"(?={_CAPITALISED} \p{{Lu}})(?<!\p{{Lu}}\p{{Ll}}{_LETTER}{{0,30}} )"
    rf"{_CAPITALISED}(?: {_CAPITALISED}){{1,2}}+(?! {_CAPITALISED})"
)
_NUMBER_WORD = rf"(?i:{'|'.join(NUMBER_WORDS)})(?!{_LETTER})"
_NUMERAL = rf"(?:[0-9]++(?:[.,/:][0-9]++)*+|{_NUMBER_WORD})(?: {_NUMBER_WORD})*+"
_TOKEN = rf"{_NUMERAL}|{_FULL_NAME}|{_LETTER}++|[{UNIT_SIGNS}]"
# Windows with fewer non-placeholder words than this are too generic to match as templates.
_MIN_WORDS = 3


def with_template(df: DataFrame, text: Column) -> DataFrame:
    """Add ``words`` (the lowercased tokens of ``text``) and their ``template``. Punctuation is dropped.

    Any word starting with an uppercase then a lowercase letter is treated as a name, since names are indistinguishable
    from other words at the start of a sentence. Multi-word values such as "Mary Ann", "twenty-five" or "3 million"
    form a single token and map to a single placeholder.
    """
    # Normalise sharp s to "ss": it uppercases to SS, which lowercasing does not reverse.
    normalized = F.replace(
        F.replace(text, F.lit("ß"), F.lit("ss")), F.lit("-"), F.lit(" ")
    )
    tokens = F.regexp_extract_all(normalized, F.lit(_TOKEN), 0)
    df = df.withColumn("tokens", tokens).withColumn(
        "words", F.transform("tokens", lambda token: F.lower(token))
    )

    def encode_token(word: Column, index: Column) -> Column:
        token = F.col("tokens")[index]
        previous = F.get("words", index - 1)
        is_unit = word.isin(*UNIT_WORDS, *UNIT_SIGNS) & (
            word.isin(*UNIT_SIGNS) | _is_number(previous)
        )
        is_name = (token != word) & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
        return (
            F.when(_is_number(word), NUMBER)
            .when(is_unit, UNIT)
            .when(is_name, NAME)
            .otherwise(F.xxhash64(word))
        )

    return df.withColumn("template", F.transform("words", encode_token)).drop("tokens")


def text_variants(text: Column) -> Column:
    """Return the distinct case and spacing variants of ``text`` that may produce different templates.

    Case determines which words are names, and punctuation determines which adjacent words form one token. Variants
    use the original separators, double spaces (which keep words separate) or single spaces (which let them combine),
    each in original, lower and title case.
    """
    separator = rf"(?:(?!(?<=[0-9])[.,/:][0-9])[^\p{{L}}\p{{M}}0-9{UNIT_SIGNS}])++"
    variants = [
        text,
        F.regexp_replace(text, separator, "  "),
        F.regexp_replace(text, separator, " "),
    ]
    return F.array_distinct(
        F.array(*variants, *map(F.lower, variants), *map(F.initcap, variants))
    )


def template_windows(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode templates into one row per zero-based ``start`` and width, with the window's hash in ``window``."""
    # Use an outer explode so Spark does not infer a non-empty filter, which would tokenize every text again.
    exploded = df.select(
        "*", F.posexplode_outer("template").alias("start", "first")
    ).drop("first")
    hashes = [window_hash(width) for width in widths]
    return exploded.withColumn(
        "window", hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
    )


def window_hash(width: int) -> Column:
    """Hash the ``width`` template tokens beginning at ``start``.

    Falls back to hashing the literal words if at least half the tokens are placeholders, since the window would
    otherwise match any list of numbers or names.
    """
    template, words = (
        [F.get(name, F.col("start") + offset) for offset in range(width)]
        for name in ("template", "words")
    )
    n_placeholders = sum(
        F.when(is_placeholder(token), 1).otherwise(0) for token in template
    )
    is_informative = n_placeholders <= min((width - 1) // 2, width - _MIN_WORDS)
    return F.when(is_informative, F.xxhash64(*template)).otherwise(F.xxhash64(*words))


def is_placeholder(token: Column) -> Column:
    """Return whether a template token is a placeholder."""
    return token.isin(NUMBER, UNIT, NAME)


def _is_number(word: Column) -> Column:
    return ((word < ":") & (word >= "0")) | word.isin(NUMBER_WORDS)
