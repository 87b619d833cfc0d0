"""Replace personal data by keyed surrogates of the same kind and form.

Found are e-mail and IP addresses, telephone and card numbers, hexadecimal secrets,
and persons.  A person is known by a title, by a known given name, or by words that introduce a
name ("my name is", a closing "Regards,") or an e-mail address that follows it; other names stay.  The same entity gets the
same surrogate in every document (so references still agree), and two entities never
share one.  Addresses at one domain keep a common domain.  A surrogate keeps the form: digits for digits, letters for letters in
the same case and script, valid addresses, and a card number's check digit.  Given
names keep their gender.  Telephone numbers are known by a country code, by the
grouping of national ones, or by a word such as "Tel." before them.  Without the secret key a surrogate can't be traced back.

Distinctness is checked over the whole corpus: entities that draw the same
surrogate, or one that is itself found in the texts, draw again until all differ.

A null text counts as empty.  Repeated rows are replaced alike.  All other columns
stay as they are.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.staging import stage
from shelfline.llm.text_arrays import chunks, text_column

# Given names by script and gender.
GIVEN_NAMES = {
    "latin-female": "Anna Emma Julia Laura Maria Sarah Lisa Mary Linda Susan Karen Nancy Claire Camille Elena Carmen Lucia Ingrid",
    "latin-male": "John James Robert Michael David Peter Thomas Paul Mark Daniel Hans Klaus Pierre Antoine Carlos Javier Miguel Lars",
    "cyrillic-female": "Анна Елена Мария Ольга Наталья Татьяна Ирина Светлана",
    "cyrillic-male": "Иван Сергей Алексей Дмитрий Михаил Николай Павел Андрей",
}
# Titles before a surname.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Господин Госпожа"
# Syllables of invented surnames.
SYLLABLES = {
    "latin": "bar den fal gor hal kel lin mar nor pel ros sel tan ver wil zan".split(),
    "cyrillic": "бар вел гор дор зим кол лав мир нов пет род сел тар фед чер яр".split(),
}

_POOLS = {pool: names.split() for pool, names in GIVEN_NAMES.items()}
_POOL_OF = {name: pool for pool, names in _POOLS.items() for name in names}
# Capital and small letters of the Latin and Cyrillic scripts.
_LETTERS = [chr(i) for i in (*range(0x41, 0x250), *range(0x400, 0x460))]
_BIG, _SMALL = ("".join(c for c in _LETTERS if test(c)) for test in (str.isupper, str.islower))
# One word of a name: Smith, McDonald, O'Brien, Smith-Jones.
_PART = rf"(?:[{_BIG}]['’])?(?:[{_BIG}][{_SMALL}]+)+"
_WORD = rf"{_PART}(?:-{_PART})*"
# Small words inside surnames.
PARTICLES = "van von der den de la di da del du ten ter zu".split()
_SURNAME = rf"(?:(?:{'|'.join(PARTICLES)})[ ]){{0,3}}{_WORD}"
# Given names that are ordinary words too, before words that show they are no names.
_NO_NAME = r"Mark[ ](?:the|a|an|this|that|these|those|your|my|our|all|each|every|it|them|as|where|with|any|one)\b"
# Most places in a text are ruled out by the first letter.
_INITIALS = "".join(sorted({name[0] for name in (*TITLES.split(), *_POOL_OF)}))
_INTRODUCED = "|".join(f"(?<={words})" for words in (
    "name is ", "name: ", "Name: ", "Regards, ", "regards, ", "Regards,\n", "regards,\n", "Sincerely, ", "Sincerely,\n", "sincerely,\n"))
_HEX = "[0-9A-Fa-f]"
_DATE = r"\d{1,2}[ ./-]\d{1,2}[ ./-](?:19|20)\d\d(?!\d)"
# National telephone numbers: 212-555-0123, 01 23 45 67 89 and 030 1234567.
_NATIONAL = "|".join((
    r"(?:1[ .-])?(?:\([2-9]\d\d\)[ .-]?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}",
    r"0\d(?:[ .-]\d\d){4}",
    r"(?=\(?0(?:[ ()/-]{0,2}\d){8})(?:\(0\d{1,4}\)[ ]?|0\d{1,4}[ /-])\d{3,8}(?:[ -]\d{2,5}){0,2}",
))
# Words before a number that is a telephone's whatever its grouping.
_CALL = "|".join(f"(?<={word}{end})" for word in ("Tel", "tel", "Phone", "phone", "Telefon", "Mobile", "mobile", "Fax", "fax")
                 for end in (" ", ": ", ". ", ".: ", ":"))
ENTITIES = re.compile("|".join((
    r"(?P<email>[A-Za-z0-9_][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)",
    r"(?<![\w.])(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)",
    rf"(?<![\w:.])(?P<ipv6>(?:{_HEX}{{0,4}}:){{2,7}}(?:\d{{1,3}}(?:\.\d{{1,3}}){{3}}|{_HEX}{{1,4}}|(?<=::)))(?!\w|:\w)",
    r"(?<![\w.])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d+\)|\d+)(?:[ .-]?\d{2,})+)(?!\d)",
    r"(?<![\w.])(?P<card>\d(?:[ -]?\d){12,18})(?![\w])",
    rf"(?<![\w.,/+-])(?!{_DATE})(?P<national>{_NATIONAL})(?![\w/]|[.,-]\d)",
    rf"(?:{_CALL})(?P<called>\(?\d(?:[ ()./-]{{0,2}}\d){{5,14}})(?!\w)",
    r"(?<![\w])(?P<secret>(?=[0-9A-Fa-f]*\d)(?:[0-9a-f]{32,}|[0-9A-F]{32,}))(?![\w])",
    rf"\b(?=[{_INITIALS}])(?:{TITLES.replace(' ', '|')})\b\.?[ ](?P<titled>(?:(?:{'|'.join(_POOL_OF)})[ ])?(?:{_WORD}[ ](?=(?:{'|'.join(PARTICLES)})[ ]))?{_SURNAME})",
    rf"\b(?=[{_INITIALS}])(?!{_NO_NAME})(?P<named>(?:{'|'.join(_POOL_OF)})(?:[ ]{_SURNAME})?)\b",
    rf"\b(?=[{_BIG}])(?:{_INTRODUCED})(?P<introduced>{_WORD}(?:[ ]{_SURNAME})?)\b",
    rf"\b(?P<addressed>{_WORD}[ ]{_SURNAME})(?=[ ][<(][\w.+-]+@)",
)))
_PERSONS = ("titled", "named", "introduced", "addressed")


def _may_hold(text: Column) -> Column:
    """Whether a text has a character or word without which it holds no entity."""
    known = text.rlike(rf"[0-9@]|::|\b(?=[{_INITIALS}])({'|'.join([*TITLES.split(), *_POOL_OF])})\b")
    for words in ("ame is ", "ame: ", "egards,", "incerely,"):
        known |= text.contains(words)
    return F.coalesce(known, F.lit(False))


class Drawer:
    """A stream of numbers that depends on the key, the entity and the attempt."""

    def __init__(self, secret: bytes, kind: str, entity: str, attempt: int) -> None:
        self.seed = hmac.new(secret, f"{kind}\0{attempt}\0{entity}".encode(), hashlib.sha256).digest()
        self.state, self.used = int.from_bytes(self.seed), 0

    def below(self, limit: int) -> int:
        """The next number from 0 up to ``limit``."""
        if self.used > 24:
            self.seed = hashlib.sha256(self.seed).digest()
            self.state, self.used = int.from_bytes(self.seed), 0
        self.used += 1
        self.state, value = divmod(self.state, limit)
        return value

    def like(self, text: str) -> str:
        """Another text of the same form: digits for digits, letters for letters."""
        return "".join(str(self.below(10)) if c.isdigit() else c if not c.isascii() or not c.isalpha()
                       else chr((65 if c.isupper() else 97) + self.below(26)) for c in text)


def _luhn(digits: str) -> int:
    """The check sum of a card number, modulo 10."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def parts(kind: str, found: str) -> list[tuple[str, str]]:
    """The entities in a match: a person's given name and surname are two, as are a mailbox and its domain."""
    if kind == "ipv6":
        return [(kind, ":".join(re.findall("....", f"{int(ipaddress.ip_address(found)):032x}")))]
    if kind in ("national", "called"):
        return [("national", re.sub(r"\D", "", found))]
    if kind == "email":
        return [("mailbox", found.lower()), ("domain", found.lower().partition("@")[2])]
    if kind not in _PERSONS:
        return [(kind, found.lower() if kind == "secret" else re.sub(r"[ ()-]", "", found))]
    out = []
    for i, word in enumerate(found.split(" ")):
        given = word in _POOL_OF and (i == 0 and (kind == "named" or " " in found))
        out.append(("given", word) if given else ("particle", word) if word in PARTICLES else ("surname", _stem(word)))
    return out


def _stem(surname: str) -> str:
    """A surname without the ending that marks a woman's in Cyrillic script."""
    return surname[:-1] if re.search("(ов|ев|ин)а$", surname) else surname


def _address(entity: str, form: str, draw: Drawer, attempt: int) -> str:
    """Another IPv6 address with the same groups of zeros, shortened like ``form``."""
    groups = []
    for group in entity.split(":"):
        width = min(4, len(group.lstrip("0")) + attempt // 8) if int(group, 16) else 0
        first = 1 + draw.below(15) if width else 0
        groups.append(f"{first:x}" + "".join(f"{draw.below(16):x}" for _ in range(width - 1)))
    head, gap, tail = form.partition("::")
    written = [side.split(":") if side else [] for side in (head, tail)]
    tail_size = len(written[1]) + ("." in tail)
    made = []
    for side, own in zip(written, (groups, groups[8 - tail_size:])):
        made.append(":".join(
            str(ipaddress.IPv4Address(int(own[i], 16) << 16 | int(own[i + 1], 16))) if "." in part else own[i].zfill(len(part))
            for i, part in enumerate(side)))
    new = gap.join(made)
    return new.upper() if re.search("[A-F]", form) else new


def surrogate(kind: str, entity: str, form: str, secret: bytes, attempt: int = 0) -> str:
    """The replacement for an entity, written like ``form``."""
    draw = Drawer(secret, kind, entity, attempt)
    if kind == "given":
        # A keyed order of the pool: each name has a successor of its own.
        names = sorted(_POOLS[_POOL_OF[entity]], key=lambda n: hmac.digest(secret, n.encode(), "sha256"))
        return names[(names.index(entity) + 1) % len(names)]
    if kind == "surname":
        script = "cyrillic" if re.search("[А-Яа-яё]", entity) else "latin"
        made = "".join(SYLLABLES[script][draw.below(16)] for _ in range(3 + attempt // 8)).capitalize()
        ending = "ова" if form != entity else "ов"
        return made + (ending if script == "cyrillic" else "")
    if kind == "ip":
        limits = {1: (0, 10), 2: (10, 90), 3: (100, 156)}
        return ".".join(str(low + draw.below(span)) for low, span in (limits[len(part)] for part in form.split(".")))
    if kind == "ipv6":
        return _address(entity, form, draw, attempt)
    if kind == "particle":
        return form
    if kind in ("mailbox", "domain"):
        kept = entity.partition("@")[0] if kind == "mailbox" else entity.rpartition(".")[0]
        made = draw.like(kept + "x" * (attempt // 8))
        # The reserved ending keeps mail from reaching anybody.
        made += ".example" if kind == "domain" else ""
        return made.upper() if form.isupper() else made
    if kind == "secret":
        made = "".join("0123456789abcdef"[draw.below(16)] for _ in entity)
        return made.upper() if form.isupper() else made
    digits = [str(draw.below(10)) for c in entity if c.isdigit()]
    if kind == "card":
        short = _luhn("".join(digits[:-1]) + "0")
        digits[-1] = str((_luhn(entity) - short) % 10)
    elif kind == "national":
        # A leading 0 or 1 is dialled before the area code, which has neither.
        prefix = 1 if entity[0] in "01" else 0
        digits[:prefix + 1] = entity[:prefix] + str(2 + draw.below(8))
    else:
        country = re.match(r"\+(\d{1,3})(?=[ (.-])", form)
        digits[:len(country[1]) if country else 1] = (country[1] if country else entity[1])
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in form)


def plain(kind: str, entity: str, secret: bytes, attempt: int) -> str:
    """The surrogate in the form in which surrogates are compared."""
    made = surrogate(kind, entity, entity, secret, attempt)
    if kind == "mailbox":
        return f"{made}@{entity.partition('@')[2]}"
    return _stem(made + "а") if kind == "surname" and made.endswith("ов") else made


def _valid(kind: str, found: str) -> bool:
    if kind in ("ip", "ipv6"):
        try:
            ipaddress.ip_address(found)
        except ValueError:
            return False
        # Names in program code such as a::b look like addresses.
        return found != "::" and (kind == "ip" or found.count(":") > 2 or any(c.isdigit() for c in found))
    return True


def mentions(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The distinct entities of each document: ``kind`` and ``entity``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            rows, kinds, entities = [], [], []
            for row, value in enumerate(text_column(batch, text).to_pylist()):
                found = {part for match in ENTITIES.finditer(value) if _valid(match.lastgroup, match[match.lastgroup])
                         for part in parts(match.lastgroup, match[match.lastgroup])}
                for kind, entity in sorted(x for x in found if x[0] != "particle"):
                    rows.append(row)
                    kinds.append(kind)
                    entities.append(entity)
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(rows, pa.int64())), pa.array(kinds, pa.string()),
                                              pa.array(entities, pa.string())], [key, "kind", "entity"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.where(_may_hold(F.col(text))).select(key, text).mapInArrow(run, f"`{key}` {kind}, kind string, entity string")


def redraws(entities: DataFrame, secret: bytes, draw: Callable[[str, str, bytes, int], str] = plain) -> DataFrame:
    """Entities whose first surrogate won't do, with the ``attempt`` that gives a distinct one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [draw(k, e, secret, a) for k, e, a in zip(*(batch.column(c).to_pylist() for c in ("kind", "entity", "attempt")))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())], [*batch.schema.names, "made"])

    # Given names are exchanged within their list, which can't collide.
    drawn = stage(entities.where("kind <> 'given'").withColumn("attempt", F.lit(0)).mapInArrow(
        run, "kind string, entity string, attempt int, made string"), "surrogates")
    while True:
        real = drawn.select("kind", F.col("entity").alias("made"), F.lit(True).alias("real"))
        owners = drawn.groupBy("kind", "made").agg(F.min(F.struct("attempt", "entity")).alias("owner"), F.count("*").alias("n"))
        taken = owners.join(real, ["kind", "made"], "left").where("n > 1 OR real")
        again = stage(drawn.join(taken, ["kind", "made"]).where("real OR entity <> owner.entity").select(
            "kind", "entity", (F.col("attempt") + 1).alias("attempt")), "collisions")
        if again.isEmpty():
            return drawn.where("attempt > 0").select("kind", "entity", "attempt")
        drawn = stage(drawn.join(again, ["kind", "entity"], "left_anti").unionByName(
            again.mapInArrow(run, "kind string, entity string, attempt int, made string")), "surrogates")


def replace(text: str, secret: bytes, attempts: dict[tuple[str, str], int]) -> tuple[str, int]:
    """A text with surrogates in place of its entities, and how many there were."""
    count = 0

    def new(match: re.Match) -> str:
        nonlocal count
        kind = match.lastgroup
        found = match[kind]
        if not _valid(kind, found):
            return match[0]
        count += 1
        known = parts(kind, found)
        between = " " if kind in _PERSONS else "@"
        forms = found.split(between) if kind in (*_PERSONS, "email") else [found]
        made = between.join(surrogate(k, e, form, secret, attempts.get((k, e), 0)) for (k, e), form in zip(known, forms))
        return match[0][:match.start(kind) - match.start()] + made + match[0][match.end(kind) - match.start():]

    return ENTITIES.sub(new, text), count


def with_surrogates(docs: DataFrame, secret: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``text`` with surrogates, and ``replaced``, the number of mentions."""
    docs = docs.select(key, F.col(text).cast("string").alias(text))
    found = stage(mentions(docs, key, text), "mentions")
    again = redraws(found.select("kind", "entity").distinct(), secret)
    special = stage(found.join(again, ["kind", "entity"]).groupBy(key).agg(
        F.collect_set(F.struct("kind", "entity", "attempt")).alias("_again")), "redrawn")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            attempts = [{(x["kind"], x["entity"]): x["attempt"] for x in row or ()} for row in batch.column("_again").to_pylist()]
            made = [replace(value, secret, known) if hint else (value, 0) for value, known, hint in zip(
                text_column(batch, text).to_pylist(), attempts, batch.column("_hint").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array([m[0] for m in made], pa.string()),
                                              pa.array([m[1] for m in made], pa.int32())], [key, text, "replaced"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.join(special, key, "left").withColumn("_hint", _may_hold(F.col(text))).mapInArrow(run, f"`{key}` {kind}, `{text}` string, replaced int")
