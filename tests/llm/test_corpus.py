"""Mixing, languages, surrogates and archives on small made-up tables."""

import gzip
import ipaddress
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from shelfline.llm import language_id, mixing, surrogates, warc

KEY = b"made up for the test"


def test_mix_meets_capped_targets(documents):
    rows = [(i, "word " * (1 + i % 9), None, "abc"[i % 3]) for i in range(600)]
    rows += [(1000, "one two", None, None), (1001, None, None, "d"), (1002, "", None, "d")]
    found = mixing.mixed_words(documents(rows)).collect()
    source = {r[0]: r[3] for r in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        assert r.taken in {r.size * n for n in range(4)}
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    total = sum(sizes.values())
    assert abs(sum(target.values()) - total) < 1e-6
    assert target[None] == 6 and target["d"] == 0  # both at their cap
    assert abs(target["b"] - 2 * target["a"]) < 1e-6 and abs(target["c"] - 3 * target["a"]) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 9 for s in target)
    assert sorted(mixing.mixed_words(documents(rows)).collect()) == sorted(found)
    mixed = mixing.mixture(documents(rows))
    assert mixed.select(F.sum(mixing.word_count("text"))).first()[0] == sum(taken.values())
    assert mixing.mixed_words(documents([])).count() == 0


def test_mix_goes_on_behind_a_document_that_does_not_fit(spark):
    end = 1 << 62
    rows = [("a", 300, i * (end // 10_000)) for i in range(10_000) if i != 5000]
    rows += [("a", 2_000_000, end // 2), ("a", 100, end - 1)] + [("b", 1000, i * (end // 4000)) for i in range(4000)]
    sized = spark.createDataFrame(rows, "source string, size long, draw long")
    mix = mixing.plan(sized).withColumnRenamed("source", "mixed")
    taken = sized.join(mix, F.col("source") == F.col("mixed")).groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("size") * mixing.times(F.col("draw"))).alias("taken"))
    found = {r.source: r for r in taken.collect()}
    assert found["a"].target > 2_900_000
    assert all(0 <= r.target - r.taken < 1000 for r in found.values())
    assert found["a"].target - found["a"].taken < 300


def test_languages_of_held_out_texts(documents):
    words = {"en": "the of and that with this from have", "de": "der die und nicht sich auch eine wird",
             "fr": "le les des une est dans pour que"}
    rows = [(i, " ".join(words[lang].split()[(i + j) % 8] for j in range(6)), lang, "s")
            for i, lang in enumerate(list(words) * 60)]
    model = language_id.train(documents(rows[:120]))
    test = documents([(*row[:2], None, row[3]) for row in rows[120:]] + [(900, "12 34", "de", "s"), (901, None)])
    found = {r.doc_id: r for r in language_id.identify(language_id.document_evidence(test), model, ["doc_id"]).collect()}
    assert all(found[i].language == lang and found[i].accepted for i, _, lang, _ in rows[120:])
    assert not found[900].accepted and found[901].language is None


def test_rare_labels_are_languages(documents):
    words = {"en": "the of and that with this from have", "de": "der die und nicht sich auch eine wird",
             "es": "el los una para como pero sus muy"}
    langs = ["en", "de"] * 60 + ["es"] * 3
    rows = [(i, " ".join(words[lang].split()[(i + j) % 8] for j in range(6)), lang, "s") for i, lang in enumerate(langs)]
    docs = documents(rows)
    found = language_id.identify(language_id.document_evidence(docs), language_id.train(docs), ["doc_id"]).collect()
    assert {r.doc_id: (r.language, r.accepted) for r in found} == {i: (lang, True) for i, _, lang, _ in rows}


def test_texts_stay_without_any_label(documents):
    docs = documents([(1, "some text"), (2, "текст"), (3, "12 34"), (4, None)])
    assert {r.doc_id for r in language_id.in_known_languages(docs).collect()} >= {1, 2}
    found = language_id.identify(language_id.document_evidence(docs), language_id.train(docs), ["doc_id"]).collect()
    assert {r.doc_id: r.accepted for r in found} == {1: True, 2: True, 3: False, 4: False}


def test_markup_and_host_settle_an_unclear_text(spark, documents):
    rows = [(i, text, lang, "s") for i, (text, lang) in enumerate([("hotel taxi auto", "de"), ("hotel taxi autos", "fr")] * 20)]
    model = language_id.train(documents(rows))
    pages = spark.createDataFrame(
        [(1, "http://a.example.org/", "<html lang='fr'><p>hotel taxi</p></html>"), (2, None, None)],
        "page_id long, url string, html string")
    found = {r.page_id: r.language for r in language_id.identify(language_id.page_evidence(pages), model, ["page_id"]).collect()}
    assert found == {1: "fr", 2: None}


def test_surrogates_keep_form_and_references(documents):
    # All persons, addresses and numbers are made up for the test.
    text = ("Dr. John Smith (john.smith@mail.example.com, 10.2.33.144) met Mary Smith. Анна Петрова, Иван Петров. "
            "Card 4111 1111 1111 1111, phone +1 (202) 555-0143, key 9F86D081884C7D659A2FEAA0C55AD015.")
    docs = documents([(1, text), (2, "Mr. Smith again: JOHN, 10.2.33.144"), (3, None), (4, "nothing here")])
    found = {r.doc_id: r for r in surrogates.with_surrogates(docs, KEY).collect()}
    made = found[1].text
    assert not re.search(r"John|Smith|Mary|Петров|Анна|10\.2\.33\.144|4111|0143|9F86", made)
    name = re.search(r"Dr\. (\w+) (\w+) \(", made)
    assert name[1] in surrogates.GIVEN_NAMES["latin-male"].split()
    assert f"Mr. {name[2]} again" in found[2].text and re.search(rf"met \w+ {name[2]}\.", made)
    card = re.search(r"Card (\d{4} \d{4} \d{4} \d{4}),", made)[1].replace(" ", "")
    assert surrogates._luhn(card) == 0
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}, key [0-9A-F]{32}\.", made)
    woman, man = re.search(r"\. (\w+) (\w+)а, (\w+) (\w+)\.", made).group(2, 4)
    assert woman == man
    assert (found[3].text, found[4].text, found[4].replaced) == ("", "nothing here", 0)


def test_names_beyond_the_list(documents):
    # All persons and addresses are made up for the test.
    texts = {"Dr. McDonald left.": "McDonald", "Dr. O'Brien left.": "O'Brien", "Mr. van der Berg left.": "Berg", "Mrs. Łukasiewicz left.": "Łukasiewicz",
             "My name is Priya Raman.": "Priya|Raman", "Ask Priya Raman (p.raman@mail.example.org).": "Priya|Raman", "Best regards,\nPriya": "Priya",
             "Mark Smith-Jones left.": "Mark|Smith|Jones", "Then Mark left.": "Mark", "Dr. Priya van Raman left.": "Priya|Raman"}
    plain = ["Mark the page.", "The Data Center opens.", "New York and Los Angeles", "The file name is long.", "A Drive in Paris"]
    found = {r.doc_id: r.text for r in surrogates.with_surrogates(documents(list(enumerate([*texts, *plain]))), KEY).collect()}
    for i, (text, names) in enumerate(texts.items()):
        assert not re.search(names, found[i]), found[i]
        assert len(found[i].split()) == len(text.split()) and found[i].split()[0] == text.split()[0] or text.startswith("Mark"), found[i]
    assert [found[len(texts) + i] for i in range(len(plain))] == plain
    assert re.fullmatch(r"Mr\. van der \w+ left\.", found[2])


def test_addresses_at_one_domain_keep_a_common_domain(documents):
    # Made-up addresses, among them all of one letter.
    texts = ["ann@post.example.org bob@post.example.org ANN@POST.EXAMPLE.ORG", " ".join(f"{c}@a.org" for c in "abcdefghijklmnopqrstuvwxyz")]
    first, second = ([x.split("@") for x in r.text.split()] for r in sorted(surrogates.with_surrogates(documents(list(enumerate(texts))), KEY).collect()))
    assert len({x[1].lower() for x in first}) == 1 and first[0][0] != first[1][0] and first[2] == [part.upper() for part in first[0]]
    assert len({x[1] for x in second}) == 1 and len({x[0] for x in second}) == 26


def test_national_numbers_and_long_addresses(documents):
    # All numbers and addresses are made up for the test.
    private = ["(212) 555-0123", "212-555-0123", "212.555.0123", "1-212-555-0123", "030 1234567", "(030) 1234567", "030/1234567",
               "01 23 45 67 89", "020 7946 0958", "Tel. 5550123", "phone: 2125550123", "2001:db8::8a2e:370:7334", "fe80::1",
               "2001:0DB8:0000:0000:0000:8A2E:0370:7334", "::ffff:192.0.2.128", "2001:db8:1:2:3:4:5:6"]
    other = ["2024-05-17", "17-05-2024", "01-02-2024", "05.06.2024 12:30:45", "01/02/2024 100 200", "version 1.2.3", "10.15.7", "12:30:45",
             "std::vector", "a::b", "::", "3.14159", "1,234,567", "0.123 4567", "100 200 300"]
    rows = [(i, f"See {text}, then go on.") for i, text in enumerate(private + other)]
    found = {r.doc_id: r for r in surrogates.with_surrogates(documents(rows), KEY).collect()}
    for i, text in rows:
        assert found[i].replaced == (i < len(private)), text
        assert (found[i].text == text) == (i >= len(private)), text
        if i < len(private) and "::ffff" not in text:
            assert re.sub("[0-9a-f]", "0", found[i].text.lower()) == re.sub("[0-9a-f]", "0", text.lower())
    digits = {re.sub(r"\D", "", found[i].text) for i in range(3)}
    assert len(digits) == 1
    short, long = (re.search(r"[0-9a-f:]{9,}", found[i].text.lower())[0] for i in (11, 13))
    assert ipaddress.ip_address(short) == ipaddress.ip_address(long)


def test_colliding_surrogates_are_drawn_again(spark):
    entities = spark.createDataFrame([("ip", f"10.0.0.{i}") for i in range(10, 40)], "kind string, entity string")

    def few(kind, entity, secret, attempt):
        return f"10.0.0.{(int(entity.rpartition('.')[2]) * 7 + attempt * 13) % 97}"

    again = {r.entity: r.attempt for r in surrogates.redraws(entities, KEY, few).collect()}
    names = [r.entity for r in entities.collect()]
    made = [few("ip", n, KEY, again.get(n, 0)) for n in names]
    assert len(set(made)) == len(made) and not set(made) & set(names)


def test_archives_hold_each_payload_once(spark, scratch_dir):
    page = "<p>WARC/1.1\r\n\r\n" + "x" * 200 + "é</p>"
    rows = [(4, "http://a.example/", page), (2, "http://b.example/", page), (9, None, page), (5, "u", "small"), (6, "u", "small"),
            (7, "u", None), (None, "u", page)]
    records = spark.createDataFrame(rows, "id long, url string, payload string").withColumn("payload", F.col("payload").cast("binary"))
    folder = os.path.join(scratch_dir, "archives")
    archives = warc.write_archives(warc.mark_revisits(records), folder)
    found = warc.resolve_revisits(warc.read_archives(archives, folder)).collect()
    types = {r.id: (r.record_type, r.refers_to, r.payload_bytes) for r in found}
    size = len(page.encode())
    assert types == {2: ("response", None, size), 4: ("revisit", 2, size), 9: ("revisit", 2, size), None: ("revisit", 2, size),
                     5: ("response", None, 5), 6: ("response", None, 5), 7: ("response", None, 0)}
    content = b"".join(gzip.open(os.path.join(folder, r.archive)).read() for r in archives.collect())
    assert content.count(b"x" * 200) == 1
