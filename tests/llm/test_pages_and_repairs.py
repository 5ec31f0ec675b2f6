"""Page texts, hard negatives and repaired conversations against plain versions, over rows that the tests make up."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from logstream.llm import conversation_repair, hard_negatives, html_text

PROSE = "This is a text of the page that has enough of the words which tell the prose of an article from a menu."
MORE = "It goes on with a second part, and that is as long as the first one because it has to be judged by itself."


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p", ""), ("no markup", "no markup"), ("a &lt; b &amp; c < d", "a < b & c < d"),
    # A marked article stays whole, short lines and all, without what its markup names as something else.
    (f"<head><title>T</title></head><header>Site</header><nav><a href=/>Home</a></nav><article class='post no-sidebar'><header><h1>Ti&shy;tle</h1>"
     f"</header><p>One<br>two\n <b>three</b><p>{PROSE}</p><div class='ad-slot'>{MORE}</div><ul><li>x</ul><form>Name <input></form>"
     f"<section id=comments><p>{MORE}</p></section></article><aside>{PROSE}</aside><footer>&copy;</footer>",
     f"Ti\xadtle\nOne two three\n{PROSE}\nx"),
    # Without one, blocks are told by their text: the menu goes, and short lines follow their neighbours.
    (f"<div><a href=/>Home</a></div><div><a href=/a>All about the site and the people of it, as a link</a></div><h2>Heading</h2><div>{PROSE}</div>"
     f"<div>Short.</div><div>{MORE}</div><div>Imprint</div><div>{'zzz ' * 60}</div><div>1999</div>",
     f"Heading\n{PROSE}\nShort.\n{MORE}\nImprint"),
    # A form around the whole page, a script with markup in it, and an element that is never closed.
    (f"<form id=all><script>var t = '</p><p>';</script><!-- <p>no</p> --><p>{PROSE}</p><div class=menu><p>{MORE}</p></form>", f"{PROSE}\n{MORE}"),
    (f"<article><p>{PROSE}</p><ul><li><a>one</a><li><a>two</a><li><a>three</a></ul><p>End</p></article>", f"{PROSE}\nEnd"),
])
def test_main_text_of_a_page(page, text):
    assert html_text.main_text(page or "") == text


def test_every_page_gives_a_row(spark):
    long = "<p>" + "the word of a long page " * 40_000
    pages = spark.createDataFrame([(1, "u", f"<p>{PROSE}", "old"), (1, "u", f"<p>{PROSE}", "old"), (None, None, None, None), (2, "", long, "")],
                                  "page_id long, url string, html string, text string")
    found = html_text.extracted(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    rows = sorted((row.page_id or 0, row.text, row.n_chars) for row in found.collect())
    assert rows == [(0, "", 0), (1, PROSE, len(PROSE)), (1, PROSE, len(PROSE)), (2, long[3:].strip(), len(long) - 4)]
    assert html_text.extracted(pages.limit(0)).count() == 0


def plain_negatives(rows, n_positives, n_negatives):
    """All anchors (ids divisible by 5) against all rows."""
    found, seen = set(), {}
    for vec_id, vector, label in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            seen[vec_id] = min(seen.get(vec_id, (label, vector)), (label, vector))
    whole = {k: [int(np.floor(256 * x)) for x in vector] for k, (_, vector) in seen.items()}
    for anchor in (k for k in seen if k % 5 == 0):
        score = {k: sum(map(int.__mul__, whole[anchor], whole[k])) for k in seen}
        order = sorted(seen, key=lambda k: (-score[k], k))
        for positive in [k for k in order if k != anchor and seen[k][0] == seen[anchor][0]][:n_positives]:
            hard = [k for k in order if seen[k][0] != seen[anchor][0] and 80 * score[positive] <= 100 * score[k] <= 100 * score[positive]]
            found |= {(anchor, positive, rank, k, score[positive], score[k]) for rank, k in enumerate(hard[:n_negatives], 1)}
    return found


@pytest.mark.parametrize("block", [hard_negatives.BLOCK, 40])
def test_hard_negatives_match_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    rng = np.random.default_rng(4)
    # Coarse components make many ties; half of all rows have one label.
    rows = [(k, [float(x) for x in rng.integers(-2, 4, 6) / 4], int(k % 4 if k % 2 else 0)) for k in range(150)]
    rows += [(200, [0.0] * 6, 1), (201, [0.5, 0.5], 1), (205, [], 2), (210, None, 1), (215, [float("nan")] * 6, 1), (220, [None] * 6, 1),
             (225, [1.0] * 6, None), (None, [1.0] * 6, 1), rows[0], (3, [0.25] * 6, 0)]
    vectors = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, label int, rank string")
    found = hard_negatives.mined(vectors, F.col("id") % 5 == 0, 3, 2).collect()
    assert len(found) == len(set(found))
    padded = [(k, v and [*v, *[0.0] * (6 - len(v))] if v != [] else [0.0] * 6, label) for k, v, label in rows]
    assert set(map(tuple, found)) == plain_negatives(padded, 3, 2)
    assert hard_negatives.mined(vectors.limit(0), F.col("id") % 5 == 0).count() == 0


def test_reading_stops_before_the_end():
    # One row stands out in every dimension, so the lists needn't be read to the end.
    vectors = np.vstack([np.tile(np.arange(1000.0)[:, None] / 10, 4), np.full((1, 4), 900.0)])
    candidates = hard_negatives.Candidates(np.arange(1001), np.zeros(1001), vectors)
    allowed = np.ones(1001, bool)
    (rows, scores), = candidates.best(np.ones(4), allowed, [hard_negatives.Span(0, 10_000)], 1)
    assert rows.tolist() == [1000] and scores.tolist() == [3600]


def plain_repair(turns, most_inserts=3):
    """The cheapest of all edits of a short conversation."""
    best = None
    options = [[("D", 3, "")] if turn == "x" else
               [("D", 3, ""), ("K", turn.isupper(), turn.lower()), *(("R", 2 + turn.isupper(), role) for role in "ua")] for turn in turns]
    inserts = [part for n in range(most_inserts + 1) for part in itertools.product("ua", repeat=n)]
    for edits in itertools.product(*options):
        for places in itertools.product(inserts, repeat=len(turns) + 1):
            if sum(map(len, places)) <= most_inserts:
                steps = [("I", 2, role) for role in places[0]]
                for edit, place in zip(edits, places[1:]):
                    steps += [edit, *(("I", 2, role) for role in place)]
                if re.fullmatch("(s?(ua)+)?", "".join(role for _, _, role in steps)):
                    found = sum(cost for _, cost, _ in steps), "".join(name for name, _, _ in steps)
                    best = min(best or found, found)
    return best


def test_the_cheapest_edits_are_found():
    for turns in ["", *"suaoxSUAO", *map("".join, itertools.product("suaxA", repeat=2)), "uua", "sau", "aUo", "xsa", "ssu"]:
        assert conversation_repair.cheapest_edits(turns) == plain_repair(turns)
    long = "s" + "ua" * 20_000 + "aUx" + "ua" * 20_000
    cost, edits = conversation_repair.cheapest_edits(long)
    roles = "".join(role[0] if role else long[at].lower() for at, role in conversation_repair.edited_turns(long, edits))
    assert cost == 8 and re.fullmatch("s?(ua)+", roles)


def test_conversations_are_repaired(spark):
    # Dialogues made up for the test.
    turns = [
        (1, 0, "system", "Be short."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 4, "user", "And now?"),
        (2, 1, "assistant", "No end \n"), (2, 1, "assistant", "No end \n"), (2, 0, "user", "Why?"),
        (3, 0, "user", " \t"), (4, None, None, "Who said it?"), (4, None, "assistant", "Me."), (None, 0, "user", None),
    ]
    table = spark.createDataFrame([(*turn, "x") for turn in turns], "conv_id long, turn int, role string, text string, cost string")
    mended, report = conversation_repair.repaired(table)
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    found = {row.conv_id: tuple(row[name] for name in names) for row in report.collect()}
    assert found == {
        1: (1, 0, 0, 0, 0, 2, "KKKKI"), 2: (0, 0, 1, 1, 1, 4, "KKD"), 3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 1, 2, "RK"), None: (0, 1, 0, 0, 0, 3, "D")}
    texts = {}
    for row in sorted(mended.collect(), key=lambda row: (row.conv_id, row.turn)):
        texts.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert texts[1][-2:] == ["user:And now?", "assistant:"] and texts[2] == ["user:Why?", "assistant:No end \n"]
    assert set(texts) == {1, 2, 4}
    assert {row.conv_id: row.sha256 for row in conversation_repair.digests(mended).collect()} == {
        conv_id: hashlib.sha256("\n".join(lines).encode()).hexdigest() for conv_id, lines in texts.items()}
    mended, report = conversation_repair.repaired(table.limit(0))
    assert mended.count() == report.count() == 0
