"""Corpus operators on small made-up rows, odd ones included, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from trackwell.llm import decontamination, line_spread, search, sharding, toxicity, warc
from trackwell.llm.html_text import main_text

DOCS = "doc_id long, text string, source string, shard string"


def docs(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, text, source, "own") for i, text, source in rows], DOCS)


def test_shards_are_even_gapless_and_stable(spark):
    rows = spark.createDataFrame([(i,) for i in range(6000)] + [(None,), (None,)], "doc_id long")
    found = sharding.assign_shards(rows, "doc_id", [1, 1, 2], [1, 1, 2, 1]).collect()
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
        assert row.grown_shard in (row.shard, 3)
    assert all(sorted(numbers) == list(range(len(numbers))) for numbers in slots.values())
    assert len(slots[2]) == pytest.approx(3000, abs=150)
    assert sum(row.grown_shard == 3 for row in found) == pytest.approx(1200, abs=120)


def test_widespread_lines_stay_in_their_first_document_only(spark):
    rows = [(i, f"menu\nown {i}\n menu \n\nrare", f"s{i % 6}") for i in range(12)]
    rows += [(20, None, "s1"), (21, "", "s2"), (22, "few", "s1"), (23, "few", "s2"), (24, "menu", None), (None, "menu\nx", "s9")]
    cleaned = {r.doc_id: r.text for r in line_spread.remove_widespread_lines(docs(spark, rows)).collect()}
    assert cleaned[None] == "menu\nx"
    assert cleaned[0] == "own 0\n\nrare"
    assert all(cleaned[i] == f"own {i}\n" for i in range(1, 12))
    assert (cleaned[20], cleaned[21], cleaned[22], cleaned[23], cleaned[24]) == (None, "", "few", "few", "")
    nothing = docs(spark, []).where("doc_id = 0")
    assert line_spread.remove_widespread_lines(nothing).columns == nothing.columns


def test_lines_differing_in_white_space_around_them_are_the_same(spark):
    rows = [(i, f"{end}menu{end}\n\t\nown {i}", f"s{i}") for i, end in enumerate(["", "\r", "\t", " \t\r", "\f"])]
    cleaned = {r.doc_id: r.text for r in line_spread.remove_widespread_lines(docs(spark, rows)).collect()}
    assert cleaned == {0: rows[0][1]} | {i: f"\t\nown {i}" for i in range(1, 5)}


def test_different_benchmark_items_with_one_id_are_all_found(spark):
    items = [(9, "which old bridge carries the narrow road over the wide river near here"),
             (9, "how many green apples fit in the small wooden box behind the door")]
    rows = [(i, f"so {text} then", "s") for i, (_, text) in enumerate([*items, (9, " ".join(text for _, text in items))])]
    found = decontamination.benchmark_matches(docs(spark, rows), spark.createDataFrame([*items, items[0]], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.share) for r in found.collect()) == [(0, 9, 1.0), (1, 9, 1.0), (2, 9, 1.0)]
    none = decontamination.benchmark_matches(docs(spark, rows), spark.createDataFrame([], "item_id long, text string"))
    assert none.count() == 0


def test_benchmark_items_are_found_with_other_values_if_used_consistently(spark):
    item = "A train leaves the town with Anna at 40 km per hour and Anna must go on for 120 km until the old bridge"
    moved = item.replace("Anna", "Ivan").replace("40", "55").replace("120", "165")
    mixed = item.replace("with Anna", "with Ivan").replace("and Anna", "and Omar")
    rows = [(1, f"Some words before. {item} and after.", "s"), (2, f"so {moved}", "s"), (3, f"so {mixed}", "s"),
            (4, " ".join(item.split()[:9]), "s"), (5, None, "s"), (6, "", "s"), (7, "clean words " * 9000, "s"), (None, item, "s")]
    benchmark = spark.createDataFrame([(9, item), (8, None), (None, item), (7, "too short")], "item_id long, text string")
    found = decontamination.benchmark_matches(docs(spark, rows), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 9), (2, 9), (None, 9)}
    kept = decontamination.remove_contaminated(docs(spark, rows), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7]


def test_benchmark_items_are_found_with_new_names_at_sentence_starts_or_one_changed_word(spark):
    item = "Anna has 5 apples. Ben gives her 3 apples. How many apples does Anna have now?"
    rows = [(1, item.replace("Anna", "Lena").replace("Ben", "Omar"), "s"), (2, item.replace("3 apples", "3 pears"), "s"),
            (3, "Lena has 5 apples. Omar gives her no pears.", "s")]
    found = decontamination.benchmark_matches(docs(spark, rows), spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [1, 2]


def test_benchmark_items_are_found_when_two_values_become_one(spark):
    item = "A train runs 40 km before noon and then 120 km until it stops at the old bridge"
    rows = [(1, item.replace("40", "60").replace("120", "60"), "s")]
    found = decontamination.benchmark_matches(docs(spark, rows), spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert [(r.doc_id, r.share) for r in found.collect()] == [(1, 1.0)]


def test_main_text_of_marked_and_unmarked_pages():
    page = ("<html><head><title>t</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><p>One\n  two<br>three <b>f</b>our"
            "<form>Mail<input></form><script>var t='</p>'</script><p>Short.</article>"
            "<div id=comments><p>First!</div><footer>Imprint</footer>")
    assert main_text(page) == "A & B One two three four Short."
    plain = page.replace("article>", "div>")
    assert main_text(plain) == "A & B One two three four Short."
    assert [main_text(odd) for odd in (None, "", "<", "<p>", "just text")] == ["", "", "<", "", "just text"]


def test_main_text_of_pages_with_open_tags_and_wrappers():
    text = "<p>The first long paragraph of this article.<p>The second long paragraph of it."
    plain = "The first long paragraph of this article. The second long paragraph of it."
    assert main_text(f"<head><title>t</title><body>{text}") == plain
    assert main_text(f"<div><p class=notice>Log in{text}</div>") == plain
    for wrapper in ("form", "div class=has-sidebar", "article class=no-sidebar", "div class=sidebar"):
        assert main_text(f"<body><{wrapper}>{text}</{wrapper.split()[0]}>") == plain


def test_main_text_is_chosen_by_its_amount():
    text = "A long paragraph of the main text, with all that happened on that day. " * 4
    links = "<p><a href=x>Link</a>" * 3
    teasers = "<article><a href=x>Teaser</a></article>" * 3
    assert main_text(f"<div><p>{text}{links}<p>The end.</div>{links}{teasers}") == f"{text}The end."


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>é" + "x" * 2000
    rows = [(1, "http://a", long), (2, "http://b\r\nX: 1", long), (3, None, None), (4, "u", "short"), (5, "u", "short"),
            (2**60 + 1, "u", "\r\n\r\nWARC/1.1\r\n\r\n"), (None, "u", long)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/warc")
    found = {r.page_id: r for r in warc.read_archives(index, f"{tmp_path}/warc").collect()}
    assert set(found) == {i for i, *_ in rows}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record = found[page_id]
        keeper = 2 if html == long and page_id != 2 else None
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (record.record_type, record.refers_to) == ("revisit" if keeper else "response", keeper)
        assert record.payload == (None if keeper else payload)
    one = warc.read_archives(index.where("page_id = 4"), f"{tmp_path}/warc").collect()
    assert [(r.page_id, bytes(r.payload)) for r in one] == [(4, b"short")]
    assert warc.read_archives(index.where("page_id = 5 and page_id = 4"), f"{tmp_path}/warc").count() == 0


def test_search_finds_what_scoring_every_document_finds(spark):
    draw = np.random.default_rng(4)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(draw.choice(words, draw.integers(1, 40), p=np.arange(60, 0, -1) / 1830)) for _ in range(700)]
    rows = [(i, text, "s") for i, text in enumerate(texts)] + [(900, None, "s"), (901, "", "s"), (None, "w1", "s")]
    asked = spark.createDataFrame([(i, texts[i]) for i in range(0, 700, 50)] + [(5000, None), (None, "w1")], "query_id long, text string")
    found = defaultdict(list)
    for r in search.top_documents(asked, docs(spark, rows), 7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.doc_id, round(r.score, 6)))
    split = {i: (text or "").split() for i, text, _ in rows if i is not None}
    average = sum(map(len, split.values())) / len(split)
    frequency = Counter(word for text in split.values() for word in set(text))
    for query in range(0, 700, 50):
        scores = {}
        for doc, text in split.items():
            times = Counter(text)
            scores[doc] = sum(math.log1p((len(split) - frequency[w] + 0.5) / (frequency[w] + 0.5)) * times[w] * 2.2
                              / (times[w] + 1.2 * (0.25 + 0.75 * len(text) / average)) for w in set(texts[query].split()) if w in times)
        best = sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))[:7]
        assert [score for _, score in found[query]] == pytest.approx([score for _, score in best], abs=1e-5)
    assert set(found) == set(range(0, 700, 50))


def test_search_leaves_texts_where_they_are_and_ranks_copies_by_id(spark):
    rows = docs(spark, [(i, "one text in many copies", "s") for i in range(99, -1, -1)])
    found = search.top_documents(spark.createDataFrame([(1, "many texts"), (2, "copies")], "query_id long, text string"), rows, 5)
    assert {(r.query_id, r.doc_id, r["rank"]) for r in found.collect()} == {(q, i, i + 1) for q in (1, 2) for i in range(5)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "CoGroup" not in plan and "Generate" not in plan  # either would copy texts for each block of queries


def test_toxicity_model_knows_unseen_spellings(spark):
    draw = np.random.default_rng(0)
    word = lambda: "".join(draw.choice(list("aeioulnrst"), 5))
    abuse = ["grumblwit", "grumblwits", "grumblwitted"]  # an invented insult
    texts, labels = [], []
    for i in range(600):
        text = [word() for _ in range(40)]
        if i % 2:
            text[3] = text[20] = abuse[i % 3]
        texts.append(" ".join(text))
        labels.append(i % 2)
    model = toxicity.train(texts, labels)
    clean = " ".join(word() for _ in range(40))
    rows = [(1, clean, "s"), (2, f"{clean} grumblwitz {clean[:60]} grumbl-wit", "s"), (3, None, "s"), (4, "", "s"), (5, "!?", "s")]
    scores = {r.doc_id: r.score for r in toxicity.with_scores(docs(spark, rows), model).collect()}
    assert scores[1] < 0.5 < scores[2]
    assert all(0 <= score <= 1 for score in scores.values())
    assert toxicity.train([], []).scores([None])[0] < 0.5


def test_template_words_of_letters_need_no_patterns(monkeypatch):
    known = decontamination.TemplateWords()
    text = "Then (Ann) ate 3 km of 2.5 apples. Ben Long saw it"
    words, hashes, kinds, opening = decontamination.template(text, known)
    kind = {decontamination.NUMBER: "#", decontamination.UNIT: "u", decontamination.NAME: "N", decontamination.LITERAL: "."}
    assert "".join(map(kind.get, kinds.tolist())) == ".N.#u.#..N.."
    assert [word for word, may_be_name in zip(words, opening) if may_be_name] == ["Then", "Ben"]
    for pattern in ("_EDGES", "_NUMBER"):
        monkeypatch.setattr(decontamination, pattern, None)
    again = decontamination.template("apples Ann", known)
    assert again[1].tolist() == [hashes[words.index("apples.")], hashes[1]] and again[2].tolist()[1] == decontamination.NAME
