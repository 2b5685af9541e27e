"""Pseudonymise PII with keyed, format-preserving surrogates, using only built-in Spark SQL functions.

Mentions that differ only in case or number punctuation are normalised to one entity. Each entity's surrogate is
derived from a keyed hash, character by character, preserving the character class (digit, vowel or consonant) and
script. A surrogate that collides with a real entity or another surrogate is regenerated, so the mapping is
consistent and one-to-one across the corpus. Given names are permuted within their script and gender.
"""

import hashlib
import hmac
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.documents import with_lookup, with_text
from ebbwatch.llm.pii_patterns import (
    ALPHABETS,
    GIVEN_NAMES,
    HEX_ALPHABETS,
    INTRODUCED_SURNAME,
    PII_KINDS,
    WORD_END,
    WORD_START,
)
from ebbwatch.sources.scratch import materialise

# After this many attempts, assume the format's value space is exhausted and add one character per further attempt.
FORMAT_PRESERVING_ATTEMPTS = 6

_ANY_KIND_PATTERN = "|".join(
    f"{kind.context}(?:{kind.pattern})" for kind in PII_KINDS if kind.name != "surname"
)
_NUMERIC_KINDS = ("card", "iban", "national_id", "phone")
_ENTITY_COLUMNS = ["kind", "head", "tail", "value"]
_SURROGATE_COLUMNS = ["kind", "head", "tail", "surrogate"]


def replace_pii(
    docs: DataFrame, secret: str, count_col: str | None = None
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, optionally adding each row's replacement count as ``count_col``.

    PII kinds are defined in :mod:`ebbwatch.llm.pii_patterns`. A surname is detected by a preceding title or given
    name, and is then replaced throughout that text. Card numbers and IBANs keep their checksums.

    Anyone with ``secret`` can test guesses of the original values. A key derived from it appears in the query plan,
    so protect plans and event logs like the secret itself. Scratch tables contain the original values until deleted.

    Texts are scanned in full. Null texts and texts without PII are unchanged, and null or duplicate ids are allowed.
    All rows and other columns are preserved, except that ``n_chars`` is updated. Empty input gives empty output.
    """
    mentions = materialise(find_pii(docs))
    entities = assign_surrogates(mentions, secret)
    replaced = mentions.join(entities, _ENTITY_COLUMNS).withColumn(
        "replacement", _match_mention_format()
    )
    replacements = F.sort_array(F.collect_set(F.struct("position", "replacement")))[
        "replacement"
    ]
    edits = replaced.groupBy("key").agg(
        F.struct(F.max("surnames").alias("surnames"), replacements.alias("new"))
    )

    joined, edit_col = with_lookup(docs, _row_key(), edits.toDF("key", "value"))
    surrogates = F.col(edit_col)["new"]
    segments = F.split("text", _mention_pattern(F.col(edit_col)["surnames"]))
    rewritten = F.array_join(
        F.zip_with(
            segments,
            surrogates,
            lambda segment, surrogate: F.concat_ws("", segment, surrogate),
        ),
        "",
    )
    counts = (
        {count_col: F.coalesce(F.array_size(surrogates), F.lit(0)).cast("long")}
        if count_col
        else {}
    )
    return (
        with_text(
            joined, F.when(surrogates.isNull(), F.col("text")).otherwise(rewritten)
        )
        .withColumns(counts)
        .drop(edit_col)
    )


def find_pii(docs: DataFrame) -> DataFrame:
    """Return one row per PII ``mention``, with its ``doc_id``, ``kind`` and ``position`` among the text's mentions.

    The entity is the normalised ``value`` plus the format's fixed prefix (``head``) and suffix (``tail``). The first
    mention in each text also carries the ``surnames`` searched for in that text.
    """
    surnames = F.array_distinct(F.regexp_extract_all("text", F.lit(INTRODUCED_SURNAME)))
    surname_pattern = F.array_join(F.sort_array(surnames, asc=False), "|")
    keyed_docs = docs.select(
        "doc_id", "text", _row_key().alias("key"), surname_pattern.alias("surnames")
    )
    matches = F.regexp_extract_all("text", _mention_pattern(F.col("surnames")), 0)
    # An inner explode would make the optimizer add a filter on the array size, running the regex twice per text.
    mentions = keyed_docs.select(
        "doc_id",
        "key",
        "surnames",
        F.posexplode_outer(matches).alias("position", "mention"),
    )

    mention, kind = F.col("mention"), F.col("kind")
    matched_kind = F.coalesce(
        *(
            F.when(mention.rlike(f"^(?:{spec.pattern})$"), spec.name)
            for spec in PII_KINDS
        ),
        F.lit("secret"),
    )
    classified = mentions.where(mention.isNotNull()).withColumn("kind", matched_kind)

    def extract_affix(patterns: dict[str, str | None]) -> Column:
        affixes = (
            F.when(kind == name, F.regexp_extract(mention, regex, 0))
            for name, regex in patterns.items()
            if regex
        )
        return F.coalesce(*affixes, F.lit(""))

    prefix = extract_affix({spec.name: spec.opening for spec in PII_KINDS})
    with_affixes = classified.withColumns(
        {
            "opening": prefix,
            "ending": extract_affix({spec.name: spec.ending for spec in PII_KINDS}),
        }
    )
    body = mention.substr(
        F.length("opening") + 1,
        F.length(mention) - F.length("opening") - F.length("ending"),
    )
    value = F.when(
        kind.isin(*_NUMERIC_KINDS), F.regexp_replace("body", r"[ .()-]", "")
    ).otherwise(F.col("body"))
    return with_affixes.withColumn("body", body).withColumns(
        {
            "surnames": F.when(F.col("position") == 0, F.col("surnames")),
            "head": F.when(kind == "phone", "").otherwise(F.col("opening")),
            "tail": F.lower("ending"),
            "value": F.when(
                kind.isin("api_key", "secret", "given_name"), value
            ).otherwise(F.lower(value)),
        }
    )


def assign_surrogates(mentions: DataFrame, secret: str) -> DataFrame:
    """Deduplicate mentions into entities and assign each a unique ``surrogate``, retrying on collisions."""
    key = hmac.new(secret.encode(), b"surrogates", hashlib.sha256).hexdigest()
    entities = materialise(mentions.select(_ENTITY_COLUMNS).distinct())
    is_given_name = F.col("kind") == "given_name"
    assigned = [
        entities.where(is_given_name).withColumn(
            "surrogate", _surrogate_given_name(key)
        )
    ]
    pending = entities.where(~is_given_name)
    for attempt in count():
        candidates = materialise(
            _with_checksum(pending.withColumn("surrogate", _drawn(key, attempt)))
        )
        reserved = reduce(
            DataFrame.union,
            [df.select(_SURROGATE_COLUMNS) for df in assigned],
            entities.toDF(*_SURROGATE_COLUMNS),
        )
        collisions = (
            reserved.union(candidates.select(_SURROGATE_COLUMNS))
            .groupBy(_SURROGATE_COLUMNS)
            .count()
            .where("count > 1")
        )
        checked = materialise(candidates.join(collisions, _SURROGATE_COLUMNS, "left"))
        assigned.append(checked.where("count IS NULL").drop("count"))
        pending = checked.where("count IS NOT NULL").select(_ENTITY_COLUMNS)
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, assigned)


def _row_key() -> Column:
    return F.struct(F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def _mention_pattern(surnames: Column) -> Column:
    """Build a regex that matches any PII kind or one of the surnames detected in the text."""
    alternatives = F.concat_ws(
        "|", F.lit(_ANY_KIND_PATTERN), F.nullif(surnames, F.lit(""))
    )
    return F.concat(F.lit(f"{WORD_START}(?:"), alternatives, F.lit(f"){WORD_END}"))


def _surrogate_given_name(key: str) -> Column:
    """Map a given name to another of the same script and gender, using a keyed cyclic permutation."""
    originals, surrogates = [], []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        originals, surrogates = originals + cycle, surrogates + cycle[1:] + cycle[:1]
    return F.map_from_arrays(
        *(F.split(F.lit(" ".join(names)), " ") for names in (originals, surrogates))
    )[F.col("value")]


def _split_characters(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _drawn(key: str, attempt: int) -> Column:
    """Generate a candidate surrogate for an entity's value on the given attempt."""
    kind, value = F.col("kind"), F.col("value")

    def keyed_hash(position: Column) -> Column:
        message = F.concat_ws(
            "\n", F.lit(key), F.lit(attempt), position, *_ENTITY_COLUMNS
        )
        return F.conv(F.substring(F.sha2(message, 256), 1, 12), 16, 10).cast("long")

    def replace_character(character: Column, position: Column) -> Column:
        lowercase = F.lower(character)
        hex_alphabets = (
            F.when(F.lit(letters).contains(lowercase), letters)
            for letters in HEX_ALPHABETS
        )
        alphabet = F.coalesce(
            F.when(
                kind.isin("ipv6", "secret") & value.rlike("^[0-9A-Fa-f:-]+$"),
                F.coalesce(*hex_alphabets),
            ),
            *(
                F.when(F.lit(letters).contains(lowercase), letters)
                for letters in ALPHABETS
            ),
            F.when(character.rlike(r"[\p{L}\p{N}]"), ALPHABETS[2]),
        )
        replacement = alphabet.substr(
            (keyed_hash(position) % F.length(alphabet) + 1).cast("int"), F.lit(1)
        )
        return F.coalesce(_match_case(character, replacement), character)

    def replace_octet(digits: Column, position: Column) -> Column:
        if attempt >= FORMAT_PRESERVING_ATTEMPTS:
            return (
                keyed_hash(position)
                % (
                    256
                    << (attempt - FORMAT_PRESERVING_ATTEMPTS)
                    // FORMAT_PRESERVING_ATTEMPTS
                )
            ).cast("string")
        min_value, n_values = (
            F.element_at(F.lit(lookup), F.length(digits))
            for lookup in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + keyed_hash(position) % n_values).cast("string")

    pad_char = F.when(kind.isin("surname", "email"), "a").otherwise("0")
    padded = F.concat(
        value, F.repeat(pad_char, max(attempt + 1 - FORMAT_PRESERVING_ATTEMPTS, 0))
    )
    ip_address = F.array_join(F.transform(F.split(value, r"\."), replace_octet), ".")
    return F.when(kind == "ipv4", ip_address).otherwise(
        F.array_join(F.transform(_split_characters(padded), replace_character), "")
    )


def _with_checksum(candidates: DataFrame) -> DataFrame:
    """Preserve each card number's original Luhn remainder, valid or not, and recompute IBAN check digits."""
    kind = F.col("kind")
    surrogate = F.col("surrogate")

    def luhn_sum(digits: Column) -> Column:
        def luhn_term(digit: Column, position: Column) -> Column:
            return (
                F.when(position % 2 == 1, F.translate(digit, "123456789", "246813579"))
                .otherwise(digit)
                .cast("int")
            )

        terms = F.transform(
            _split_characters(F.reverse(F.concat("head", digits))), luhn_term
        )
        return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)

    def modulo_97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    payload = surrogate.substr(F.lit(1), F.length(surrogate) - 1)
    card = F.concat(
        payload,
        F.pmod(
            luhn_sum(F.col("value")) - luhn_sum(F.concat(payload, F.lit("0"))),
            F.lit(10),
        ),
    )
    account = surrogate.substr(F.lit(3), F.length(surrogate))
    check_digits = 98 - F.aggregate(
        _split_characters(F.concat(account, "head", F.lit("00"))), F.lit(0), modulo_97
    )
    iban = F.concat(F.format_string("%02d", check_digits), account)
    return candidates.withColumn(
        "surrogate",
        F.when(kind == "card", card).when(kind == "iban", iban).otherwise(surrogate),
    )


def _match_case(reference: Column, letter: Column) -> Column:
    return F.when(reference != F.lower(reference), F.upper(letter)).otherwise(letter)


def _match_mention_format() -> Column:
    """Format a surrogate to match the case and punctuation of the original mention."""
    kind = F.col("kind")
    surrogate = F.col("surrogate")

    def make_state(text: Column, n_consumed: Column) -> Column:
        return F.struct(text.alias("text"), n_consumed.alias("used"))

    def merge(acc: Column, character: Column) -> Column:
        letter = _match_case(character, surrogate.substr(acc["used"] + 1, F.lit(1)))
        is_punctuation = kind.isin(*_NUMERIC_KINDS) & F.lit(" .()-").contains(character)
        copied = make_state(F.concat(acc["text"], character), acc["used"])
        return F.when(is_punctuation, copied).otherwise(
            make_state(F.concat(acc["text"], letter), acc["used"] + 1)
        )

    def finish(acc: Column) -> Column:
        return F.concat(
            "opening",
            acc["text"],
            surrogate.substr(acc["used"] + 1, F.length(surrogate)),
            "ending",
        )

    formatted = F.aggregate(
        _split_characters("body"), make_state(F.lit(""), F.lit(0)), merge, finish
    )
    return F.when(kind.isin("given_name", "ipv4"), surrogate).otherwise(formatted)
