"""Replacing personal data and credentials by surrogates of the same kind and format.

A surrogate comes from a keyed hash of the value, so a value has the same one in all
documents, and without the key it leads back to nothing. Letters stay letters of their
case, digits stay digits, and names keep their gender and script. Values that would
share a surrogate, or get one that is itself a value of the texts, draw again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.batches import release_memory, row_slices
from tallystream.session import materialize

#: Forms of address that mark a name, by gender.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Madam", "Lady", "Dame", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Sra", "Señorita", "Srta", "Doña", "госпожа", "Госпожа"],
    "m": ["Mr", "Mister", "Sir", "Lord", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Don", "господин", "Господин"],
    "": ["Dr", "Doctor", "Prof", "Professor", "Mx", "Doktor", "Docteur", "Professeur", "Doctora", "Dra", "Profesor", "Profesora", "доктор", "Доктор", "профессор", "Профессор"],
}
GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
NAME = re.compile(r"\b(?P<titles>(?:(?:%s)\.?[  ]+)+)(?P<name>[^\W\d_a-zа-я][\w'’-]+(?:[  ][^\W\d_a-zа-я][\w'’-]+){0,3})" % "|".join(GENDER))
#: Frequent given names by gender that are seldom other words; with a family name, they need no form of address.
GIVEN_NAMES = {
    "f": """Anna Maria Mary Elizabeth Jennifer Linda Barbara Susan Jessica Sarah Karen Nancy Margaret Emily Michelle Amanda
        Laura Emma Olivia Sophie Julia Katharina Sabine Ursula Monika Claudia Nathalie Isabelle Camille Céline Carmen Lucía
        Marta Elena Анна Мария Елена Ольга Наталья Татьяна""".split(),
    "m": """John James Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Anthony Steven Paul Andrew
        Kevin Brian George Edward Peter Hans Klaus Jürgen Wolfgang Stefan Jean Pierre Michel Philippe François Antonio José
        Manuel Carlos Javier Miguel Александр Сергей Дмитрий Алексей Андрей Иван""".split(),
}
GIVEN_GENDER = {name: gender for gender, names in GIVEN_NAMES.items() for name in names}
FULL_NAME = re.compile(r"(?P<given>%s)[  ](?:[^\W\d_a-zа-я]\.?[  ])?(?P<family>[^\W\d_a-zа-я][\w'’-]+)" % "|".join(GIVEN_GENDER))
#: Ends of a word that are no part of the name.
POSSESSIVE = re.compile(r"(?:['’]s?|-)$")
PATTERN = re.compile(
    r"(?P<email>(?<![\w.%+-])[\w.%+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<secret>\b(?:AKIA|ASIA)[0-9A-Z]{16}\b|\b(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{32,64}\b"
    r"|(?:(?<=password=)|(?<=passwd=)|(?<=secret=)|(?<=token=)|(?<=api_key=))[^\s\"',;]{6,})"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
    r"|(?P<ipv6>(?<![\w:.])(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}"
    r"|(?=[a-fA-F]{0,3}\d)[0-9a-fA-F]{3,4}(?::[0-9a-fA-F]{1,4}){0,5}::(?:[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){0,5})?)(?![\w:]))"
    r"|(?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))"
    r"|(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?\d|0\d)(?:[ .-]\d\d){4}(?![\w-])"
    r"|(?<![\w+])(?!(?:(?:19|20)\d\d[ -]){2}(?:19|20)\d\d\b)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4}(?![\w-])|(?<![\w+])\+\d{8,15}(?!\d))"
)
#: Runs of digits that may hold a card number, and how many digits one has by its first digit.
DIGIT_RUN, DIGITS = re.compile(r"(?<![\d-])\d(?:[ -]?\d){13,18}(?![\d-])"), re.compile(r"\d+")
CARD_SIZES = {2: {16}, 3: {14, 15, 16}, 4: {16, 19}, 5: {16}, 6: {16, 17, 18, 19}}
#: All but names, IBAN numbers and access keys hold one of these in every word that they spread over.
HINT = re.compile(r"[0-9@=]+")
#: Starts of those IBAN numbers and access keys; a text with one is searched as a whole.
UNHINTED = re.compile(r"A[KS]IA[0-9A-Z]{16}|[A-Z]{2}\d{2} ?[A-Z0-9]{4} ?[A-Z0-9]{4}")
BLANK = re.compile(r"\s|$")
SYLLABLES = {
    "latin": [a + b for a in ("b", "d", "f", "k", "l", "m", "n", "r", "s", "t", "v") for b in "aeiou"],
    "cyrillic": [a + b for a in "бвдклмнрст" for b in "аеио"],
}
ENDINGS = {("latin", "f"): "a", ("latin", "m"): "n", ("latin", ""): "er", ("cyrillic", "f"): "а", ("cyrillic", "m"): "н", ("cyrillic", ""): "ко"}


def numbers(key: str, kind: str, value: str, turn: int) -> Iterator[int]:
    """An endless keyed sequence of numbers below 2^32 for a value."""
    block = 0
    while True:
        seed = f"{kind}\0{turn}\0{block}\0{value}".encode()
        digest = hashlib.blake2b(seed, key=hashlib.sha256(key.encode()).digest()).digest()
        yield from (int.from_bytes(digest[i : i + 4]) for i in range(0, 64, 4))
        block += 1


def luhn(digits: list[int]) -> int:
    """Checksum of a card number; 0 if it is valid."""
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10


def scrambled(value: str, draw: Iterator[int], letters: str = "abcdefghijklmnopqrstuvwxyz", kept: int = 0) -> str:
    """Other ASCII digits and letters in the same places; the first ``kept`` characters stay."""
    out = list(value[:kept])
    for c in value[kept:]:
        if c.isdecimal():
            out.append(str(next(draw) % 10))
        elif c.isalpha():
            new = letters[next(draw) % len(letters)]
            out.append(new.upper() if c.isupper() else new)
        else:
            out.append(c)
    return "".join(out)


def surrogate(kind: str, value: str, key: str, turn: int = 0) -> str:
    """The replacement of one value. ``turn`` counts draws after collisions."""
    draw = numbers(key, kind, value, turn)
    if kind == "email":
        # the host becomes a reserved one, so no surrogate is anyone's address
        local, _, host = value.partition("@")
        return scrambled(local, draw) + "@" + scrambled(host.split(".")[0], draw) + ".example." + ("org" if host.endswith("org") else "com")
    if kind == "secret":
        return scrambled(value, draw, kept=4) if re.match("A[KS]IA", value) else scrambled(value, draw, "abcdef")
    if kind == "ip":  # each part keeps its number of digits
        spans = {1: (0, 10), 2: (10, 90), 3: (100, 156)}
        return ".".join(str(low + next(draw) % n) for low, n in (spans[len(str(int(p)))] for p in value.split(".")))
    if kind == "ipv6":
        return scrambled(value, draw, "abcdef", kept=value.index(":"))
    if kind == "card":
        new = scrambled(value, draw, kept=1)
        last = (int(new[-1]) - luhn([int(c) for c in new if c.isdecimal()])) % 10
        return new[:-1] + str(last)
    if kind == "phone":
        return scrambled(value, draw, kept=re.match(r"(?:\+\d{1,3}(?=[ .(-]))?", value).end())
    if kind == "iban":
        return scrambled(value, draw, kept=2)
    if kind.startswith("name"):
        script = "cyrillic" if re.search("[а-яА-Я]", value) else "latin"
        parts = [SYLLABLES[script][next(draw) % len(SYLLABLES[script])] for _ in range(2 + next(draw) % 2 + turn)]
        new = "".join(parts) + ENDINGS[script, kind[5:]]
        return new.upper() if len(value) > 1 and value.isupper() else new.capitalize()
    return scrambled(value, draw)


def hinted_stretches(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the runs of words that hold a digit or another hint."""
    begin = end = -2
    for hint in HINT.finditer(text):
        if hint.start() < end:
            continue  # in the same word as the last
        start = hint.start()
        while start and not text[start - 1].isspace():
            start -= 1
        if start > end + 1:
            if end > 0:
                yield begin, end
            begin = start
        end = BLANK.search(text, hint.end()).start()
    if end > 0:
        yield begin, end


def cards(text: str, start: int, end: int) -> Iterator[tuple[int, int, str, str]]:
    """Card numbers: groups of digits with a card's first digit, length and checksum.

    Article, order and book numbers stay, and so do other numbers beside a card's.
    """
    for run in DIGIT_RUN.finditer(text, start, end):
        groups = [m.span() for m in DIGITS.finditer(text, *run.span())]
        while groups:
            begin, used = groups[0][0], 1
            for last in reversed(range(len(groups))):
                value = text[begin : groups[last][1]]
                digits = [int(c) for c in value if c.isdecimal()]
                if len(digits) in CARD_SIZES.get(digits[0], ()) and luhn(digits) == 0:
                    yield begin, groups[last][1], "card", value
                    used = last + 1
                    break
            groups = groups[used:]


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of everything to replace, in order.

    A name gives one entity for each of its words: the last one is the family name, so
    it has the same surrogate with any given name and title. Words of a name that follows a
    form of address or start with a frequent given name are found wherever they stand in the text.
    """
    spans = [(0, len(text))] if UNHINTED.search(text) else [*hinted_stretches(text)]
    found = [(m.start(), m.end(), m.lastgroup, m.group()) for span in spans for m in PATTERN.finditer(text, *span)]
    found += [card for span in spans for card in cards(text, *span)]
    if kinds := named_words(text):
        mention = re.compile(r"(?<!\w)(?:%s)(?!\w)" % "|".join(map(re.escape, sorted(kinds, key=len, reverse=True))))
        found += [(m.start(), m.end(), kinds[m.group()], m.group()) for m in mention.finditer(text)]
    kept, at = [], 0
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if entity[0] >= at:
            kept.append(entity)
            at = entity[1]
    return kept


def named_words(text: str) -> dict[str, str]:
    """The words of all names after a form of address or with a frequent given name, with their kind."""
    kinds: dict[str, str] = {}
    for match in FULL_NAME.finditer(text):
        if match.start() and text[match.start() - 1].isalnum():
            continue  # the end of a longer word; the pattern itself would search far slower with this condition
        kinds[match["given"]] = "name:" + GIVEN_GENDER[match["given"]]
        kinds.setdefault(POSSESSIVE.sub("", match["family"]), "name:")
    if any(title in text for title in GENDER):
        for match in NAME.finditer(text):
            gender = max(GENDER[title.rstrip(".")] for title in match["titles"].split())
            words = [POSSESSIVE.sub("", word) for word in match["name"].split()]
            for i, word in enumerate(words):
                kinds[word] = max(kinds.get(word, ""), "name:" + (gender if i < len(words) - 1 else ""))
    return kinds


def found_entities(text: Column) -> Column:
    """Array of (kind, value) of a text, repeats included."""

    @F.arrow_udf("array<struct<kind string, value string>>")
    def found(batch: pa.Array) -> pa.Array:
        release_memory()
        rows = [[{"kind": k, "value": v} for *_, k, v in entities(x.as_py() or "")] for x in batch]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))

    return found(text)


def redrawn_values(values: DataFrame, key: str) -> DataFrame:
    """Values whose first surrogate is taken: columns value, kind, turn.

    ``values`` holds distinct (kind, value). Of the values that draw one surrogate, the
    smallest keeps it; no value may get one that is itself among the values. The others
    draw again until all are settled.
    """

    @F.arrow_udf("string")
    def drawn(kind: pa.Array, value: pa.Array, turn: pa.Array) -> pa.Array:
        return pa.array([surrogate(k.as_py(), v.as_py(), key, t.as_py()) for k, v, t in zip(kind, value, turn, strict=True)], pa.string())

    taken = values.select(F.col("value").alias("new"), F.lit(-1).alias("turn"), F.lit("").alias("kind"), F.lit("").alias("value"))
    waiting, settled, turn = values, [], 0
    while True:
        draws = waiting.select(drawn("kind", "value", F.lit(turn)).alias("new"), F.lit(turn).alias("turn"), "kind", "value")
        # a value of the texts, then an earlier draw, then the smallest value owns a surrogate
        owner = taken.unionByName(draws).groupBy("new").agg(F.min(F.struct("turn", "kind", "value")).alias("owner"))
        draws = materialize(draws.join(owner, "new").withColumn("own", F.col("owner") == F.struct("turn", "kind", "value")), "surrogates")
        kept = draws.where("own").select("new", "turn", "kind", "value")
        taken = taken.unionByName(kept)
        if turn:
            settled.append(kept.select("kind", "value", "turn"))
        waiting = draws.where("NOT own").select("kind", "value")
        turn += 1
        if waiting.isEmpty():
            break
    out = values.select("kind", "value", F.lit(0).alias("turn")).where("false")
    for part in settled:
        out = out.unionByName(part)
    return out


def with_surrogates(docs: DataFrame, secret_key: str, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with personal data and credentials of column ``text`` replaced.

    Found are e-mail, IP and IBAN numbers, cards, phones, US social security numbers,
    access keys, hexadecimal digests, and names that follow a form of address or start with
    a frequent given name. All else in a text stays as it is, null stays null, and other columns are kept.
    """
    # texts are known by their hash here: keys may be missing or repeated
    label = F.xxhash64(text, F.length(text))
    mentions = materialize(
        docs.where(F.col(text).isNotNull()).select(label.alias("label"), F.explode(F.array_distinct(found_entities(F.col(text)))).alias("e")).select("label", "e.*"), "entities"
    )
    redrawn = redrawn_values(mentions.select("kind", "value").distinct(), secret_key)
    changes = mentions.distinct().join(redrawn, ["kind", "value"]).groupBy("label").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "kind", "value"), "turn"))).alias("turns")
    )
    changes = materialize(changes, "redrawn")

    @F.arrow_udf("string")
    def replaced(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        release_memory()
        for batch, turns in batches:
            # slice by slice, so that few texts are held twice
            for texts, drawn in zip(row_slices(batch, 200), row_slices(turns, 200), strict=True):
                yield pa.array([None if not x.is_valid else replace_all(x.as_py(), secret_key, dict(t.as_py() or [])) for x, t in zip(texts, drawn, strict=True)], pa.string())

    turns, name = "turns of values", "label of text"
    joined = docs.withColumn(name, label).join(changes.select(F.col("label").alias(name), F.col("turns").alias(turns)), name, "left")
    return joined.withColumn(text, replaced(F.col(text), F.col(turns))).select(*docs.columns)


def replace_all(text: str, key: str, turns: dict[str, int]) -> str:
    """A text with every entity replaced; ``turns`` has the values that drew again."""
    out, at = [], 0
    for start, end, kind, value in entities(text):
        out += [text[at:start], surrogate(kind, value, key, turns.get(f"{kind}:{value}", 0))]
        at = end
    return "".join([*out, text[at:]])
