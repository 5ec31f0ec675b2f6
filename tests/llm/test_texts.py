"""Operators on texts against plain Python versions, over made-up rows with nulls, repeats and odd texts."""

import hashlib
import re
import time
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from logstream.llm import line_dedup, personal_data, quality_rules, simhash

SCHEMA = "doc_id long, text string, source string, one string"
# Made up for the test: the addresses and numbers belong to nobody.
TEXTS = [
    None, "", " \t\n", "word", "two words", "The The THE the a a a a a", "a b c a b c a b c\na b c\n\na b c\n x",
    "mail x.y@host.example.com,b@c.d@e.f or b@c", "ip 1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.255 12.3.4",
    "card 4111 1111 1111 1111 and 4111111111111112, 4111-1111-1111-1111.", "call +1 (555) 555-0100 1.2.3.4 or +49 30 555 0100",
    "é" * 50 + " 🎉 +1 555 555 0100 é@x.yz", "#*$ | & <b> % " * 30, "w" * 5000, "1 " * 3000, "\n" * 500,
]


def rows(spark, texts=TEXTS):
    data = [(k, text, f"s{k % 3}", "extra") for k, text in enumerate(texts)]
    return spark.createDataFrame([*data, data[-1], (None, "the null row", None, None)], SCHEMA)


def expected_measures(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_match_a_plain_count(spark):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = quality_rules.judged(rows(spark)).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        assert tuple(row[name] for name in names) == expected_measures(row.text)
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)


def test_rules_keep_prose_and_drop_symbols(spark):
    prose = " ".join(f"the word{k} of line{k} is here." for k in range(20))
    docs = rows(spark, [prose, " ".join(f"w{k} |" for k in range(100)), None])
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert [row.doc_id for row in kept.collect()] == [0]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def strict_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for k, (kind, pattern) in enumerate(patterns.items()):
        for match in re.finditer(pattern, text or ""):
            digits = [int(c) for c in match[0] if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in match[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((match.start(), k, match.end(), kind))
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_strict_spans_match_plain_patterns_and_stay(spark):
    docs = rows(spark)
    found = personal_data.detected(docs, personal_data.fit(docs)).select(
        "doc_id", personal_data._listed("strict").alias("strict"), personal_data._listed("spans").alias("spans")).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        assert row.strict == strict_spans(None if row.doc_id is None else TEXTS[row.doc_id])
        assert set(row.strict.split(",")) <= {*row.spans.split(","), ""}
    assert any(row.strict for row in found)
    assert personal_data.fit(docs.limit(0)).least == [float("inf")] * 4


def test_strict_spans_of_a_text_with_very_many_numbers(spark):
    # Made-up addresses and numbers.
    text = "é a 17, b 5; " * 40_000 + "to x@example.org or +1 555 555 0100 🎉 " * 1_100
    found = personal_data.with_strict_spans(rows(spark, [text])).select(personal_data._listed("strict").alias("strict")).first()
    assert found.strict == strict_spans(text)


def test_trees_find_phone_numbers_without_country_code(spark):
    # Made-up numbers. The strict rules only know those with a plus sign.
    known = [f"word {k} call +1 ({200 + k}) 555-{1000 + 7 * k} or write" for k in range(80)]
    personal = [f"ask for ({300 + k}) 555-{2000 + 3 * k} there" for k in range(20)] + [f"it is {300 + k}-555-{2000 + 3 * k}, Anna" for k in range(20)]
    others = ["on 2026-03-08 at noon", "from 08.03.2026 on", "in 1999-2004 only", "order 1234567890 came", "at 2026-03-08 10:15 sharp", "cost 12.345.678 in all",
              "book 978-3-16-148410-0 of it", "number 4111111111111112 fails", "page 300.1.1.1 has none"] * 3
    detector = personal_data.fit(rows(spark, known))
    found = personal_data.detected(rows(spark, personal + others), detector).where("doc_id is not null").dropDuplicates(["doc_id"]).collect()
    hits = {row.doc_id for row in found if row.spans}
    right = len(hits & set(range(len(personal))))
    assert right / len(personal) >= 0.9 and right / len(hits) >= 0.9
    assert not any(row.strict for row in found)


def plain_fingerprint(text, size):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("size", [1, 3])
def test_fingerprint_is_the_majority_of_shingle_hashes(size):
    for text in TEXTS:
        assert simhash.fingerprint((text or "").encode(), size) == plain_fingerprint(text, size)


def test_links_connect_exactly_the_fingerprints_two_bits_apart(spark):
    base = int(hashlib.md5(b"any").hexdigest()[:16], 16)
    # A chain with steps of two bits, neighbours of an anchor, and words three bits away from all.
    fps = {0, 1 << 63, base, base ^ 3, base ^ 15, base ^ 63, base ^ (7 << 20), base ^ (7 << 20) ^ (1 << 63),
           base ^ (0b111 << 40), *(1 << k for k in (5, 9))}
    signed = [fp - (1 << 64) if fp >> 63 else fp for fp in fps]
    links = simhash._links(spark.createDataFrame([(fp,) for fp in signed], "fp long")).collect()
    near = {(a, b) for a in signed for b in signed if a != b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 2}
    assert {(row.a, row.b) for row in links} <= near

    def groups(pairs):
        root = {fp: fp for fp in signed}
        for _ in signed:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert groups([(row.a, row.b) for row in links]) == groups(near)


def test_near_duplicates_keep_every_row_and_one_text_of_each_group(spark):
    text = "one of the many plain texts of the test that stand here twice"
    docs = rows(spark, ["", text, text.upper(), None, "another text with other words in it"])
    found = {row.doc_id: row.component_id for row in simhash.near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 1, 3: 0, 4: 4, None: None}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(row.doc_id for row in kept.collect()) == Counter([0, 1, 4, None])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_shared_lines_go_and_copies_stay(spark):
    shared = "all rights are reserved here"
    docs = [(k, f"text number {k} has its own words\n{shared}\nand {k} an end of its own", f"site{k % 9}", "") for k in range(12)]
    copies = [(100 + k, "a text that was copied whole to many sites", f"site{k}", "") for k in range(9)]
    odd = [(200, None, "site1", ""), (201, "", None, ""), (None, shared, "site1", ""), docs[0]]
    table = spark.createDataFrame(docs + copies + odd, SCHEMA)
    found = line_dedup.without_boilerplate(table, min_sites=8).collect()
    assert len(found) == table.count()
    for row in found:
        if row.doc_id is not None and row.doc_id < 100:
            assert row.text == f"text number {row.doc_id} has its own words\nand {row.doc_id} an end of its own"
            assert row.n_removed == 1
        else:
            assert row.n_removed == 0
    assert {row.text for row in found if row.doc_id and 100 <= row.doc_id < 200} == {copies[0][1]}
    sites = {row.sites for row in line_dedup.shared_lines(table, min_sites=9).collect()}
    assert sites == {9}
    assert line_dedup.without_boilerplate(table.limit(0)).count() == 0
    # Too many shared lines to hold: the same result by a join.
    joined = line_dedup.without_boilerplate(table.withColumn("n_removed", F.lit("clashes")), min_sites=8, most_held=0)
    assert sorted(map(str, joined.collect())) == sorted(map(str, found))


def test_filters_on_a_verdict_measure_each_text_once(spark):
    # These texts took minutes when the filter was applied below the measures.
    docs = spark.createDataFrame([(k, " ".join(f"the w{i % 997} {k}" for i in range(2000)), "x") for k in range(8)], "doc_id long, text string, one string")
    judged = quality_rules.judged(docs)
    start = time.monotonic()
    assert judged.where("kept").count() + judged.where("not kept").count() == 8
    assert time.monotonic() - start < 60


def test_shared_lines_go_whatever_their_share_of_the_text(spark):
    shared = "all rights are reserved here by the owners of this site"
    pages = [(k, f"{shared}\npage {k} is short", f"site{k}", "") for k in range(9)]
    copies = [(100 + k, f"a text that was copied whole\n{shared}", f"site{k}", "") for k in range(9)]
    alone = [(200, shared, "site1", "")]
    found = line_dedup.without_boilerplate(spark.createDataFrame(pages + copies + alone, SCHEMA)).collect()
    assert {row.doc_id: row.text for row in found} == {
        **{k: f"page {k} is short" for k in range(9)}, **{100 + k: "a text that was copied whole" for k in range(9)}, 200: ""}
    assert all(row.n_removed == 1 for row in found)


def test_shared_lines_of_one_word_go(spark):
    pages = [(k, f"Menu\npage {k} has a text\n \t\n\nLog in", f"site{k}", "") for k in range(9)]
    found = line_dedup.without_boilerplate(spark.createDataFrame(pages, SCHEMA)).collect()
    assert {row.doc_id: (row.text, row.n_removed) for row in found} == {k: (f"page {k} has a text\n \t\n", 2) for k in range(9)}


def test_one_text_of_each_group_stays_whatever_its_doc_id(spark):
    first, second, third = (f"a text about {what} that has words of its own" for what in ("rivers", "old castles", "cooking at sea"))
    docs = [(1, first, "", ""), (1, second, "", ""), (2, second, "", ""), (None, third, "", ""), (None, third, "", ""),
            (None, first, "", "")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(docs, SCHEMA)).collect()
    assert Counter((row.doc_id, row.text) for row in kept) == Counter([(1, first), (1, second), (None, third)])
