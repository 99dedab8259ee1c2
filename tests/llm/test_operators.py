"""Operators on text corpora, against brute force, exact round trips or known answers.

All texts, pages and vectors are made up for the tests.
"""

from __future__ import annotations

import os
import random
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from isoterma.llm import decontamination, embeddings, extraction, language, lines, minhash, passages, tokens, toxicity, warc
from isoterma.llm.words import return_memory

ODD = [(900, None), (901, ""), (902, "  \n "), (903, "one"), (None, "no id here at all my friend"), (904, "!!! ???")]


def words(n: int, seed: int, letters: str = "abcdefghij") -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice(letters) for _ in range(6)) for _ in range(n)]


def frame(spark, rows):
    """Documents with a further column, named like one that an operator adds."""
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")


def test_near_duplicates_match_brute_force(spark):
    base = words(60, 1)
    docs = []
    for i in range(24):
        text = list(base)
        for k in range(i % 6):
            text[(7 * k + i) % 60] = f"w{i}x{k}"
        docs.append((i, " ".join(text)))
    docs += [(50, docs[3][1].upper()), (51, docs[3][1]), (51, docs[3][1]), *ODD]
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, t in docs if t and i is not None for w in [t.lower().split()] if len(w) >= 5}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = minhash.near_duplicates(frame(spark, docs)).collect()
    assert len(found) == len(docs)
    assert {r.doc_id: r.component_id for r in found if r.doc_id in sets} == group
    assert all(r.kept for r in found if r.doc_id in (900, 901, 902, 904))
    kept = minhash.drop_near_duplicates(frame(spark, docs))
    assert kept.columns == ["doc_id", "text", "score"]
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id in sets) == sorted(set(group.values()))


def test_near_duplicate_vectors_match_brute_force(spark):
    pick = np.random.default_rng(3)
    base = pick.standard_normal((6, 16))
    vectors = np.repeat(base, 5, axis=0) + 0.12 * pick.standard_normal((30, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(40, rows[0][1], 0), (41, None, 0), (42, [0.0] * 16, 0), (43, [float("nan")] * 16, 0), (44, rows[0][1], None), (45, [], 0)]
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = [r for r in rows if r[0] <= 40]
    unit = np.array([r[1] for r in usable])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & np.equal.outer([r[2] for r in usable], [r[2] for r in usable])
    assert [found[r[0]].n_links for r in usable] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(41, 46))


def test_lines_within_two_edits_repeat(spark):
    line = "The quick brown fox jumps over the lazy dog again"
    docs = [(1, f"{line}\nshort\n{line}"), (2, f"Another line that is long enough to count.\n{line[:10]}X{line[10:]}"), (3, line.replace("fox", "cat")), *ODD]
    found = {r.doc_id: r.repeated for r in lines.repeated_lines(frame(spark, docs)).collect()}
    assert found[1] == [2] and found[2] == [1] and found[3] == [] and found[900] == []
    left = {r.doc_id: r.text for r in lines.drop_repeated_lines(frame(spark, docs)).collect()}
    assert left[1] == f"{line}\nshort" and left[900] is None and len(left) == len(docs)
    pairs = spark.createDataFrame([("kitten" * 6, "kitten" * 6), ("abcdefgh", "bcdefghi"), ("abcd", "dcba"), ("", "ab")], "a string, b string")
    assert [r[0] for r in pairs.select(lines.within_edits(F.col("a"), F.col("b"))).collect()] == [True, True, False, True]


def test_lines_only_leave_for_lines_that_stay(spark):
    pick = random.Random(4)
    line = "the weather station on the hill was read at noon"
    texts = {line}
    for _ in range(60):
        old = list(pick.choice(sorted(texts)))
        old[pick.randrange(len(old))] = pick.choice("abcdef")
        texts.add("".join(old))
    numbered = [f"{i} | Temperature of the station was noted" for i in range(1000, 1200)]
    docs = [(1, "\n".join(sorted(texts)[::2])), (2, "\n".join(sorted(texts)[1::2])), (3, "\n".join(numbered[:100])), (4, "\n".join(numbered[100:]))]
    columns = [(*d, "x", "y") for d in docs]
    left = lines.drop_repeated_lines(spark.createDataFrame(columns, "doc_id long, text string, id string, repeated string")).collect()
    assert {r.doc_id: r.text for r in left if r.doc_id > 2} == dict(docs[2:])
    kept = [k for r in left if r.doc_id <= 2 for k in r.text.split("\n")]
    assert 0 < len(kept) < len(texts)

    def near(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1] <= 2

    assert all(any(near(t, k) for k in kept) for t in texts)
    assert not any(near(a, b) for a in kept for b in kept if a < b)


def test_short_lines_repeat_exactly(spark):
    docs = [(1, "All rights reserved.\n\nOne"), (2, "Two\n\nAll rights reserved.\n \nTwo"), (3, "All rights reserved!\n \nTen")]
    found = {r.doc_id: r.repeated for r in lines.repeated_lines(frame(spark, docs)).collect()}
    assert found == {1: [], 2: [2, 4], 3: []}


def test_edited_passage_is_found(spark):
    passage = words(80, 5)
    edited = [*passage[:30], "other", *passage[31:60], *passage[61:]]
    docs = [(1, " ".join(words(40, 6) + passage)), (2, " ".join(words(20, 7) + edited + words(20, 8))), (3, " ".join(words(200, 9))), *ODD]
    found = passages.repeated_passages(frame(spark, docs)).collect()
    assert {i for r in found for i in (r.doc_id, *r.sources)} == {1, 2}
    assert found[0].last_word - found[0].first_word >= 75


def test_passages_around_different_words_are_found(spark):
    opening, closing = words(55, 20), words(55, 21)
    docs = [(i, " ".join(opening + words(70, 30 + i) + closing)) for i in (1, 2)]
    found = passages.repeated_passages(frame(spark, docs)).collect()
    assert sorted((r.first_word, r.last_word, r.identity) for r in found) == [(0, 55, 1.0), (125, 180, 1.0)]


def test_moved_passages_are_found(spark):
    a, b, c = words(150, 40), words(150, 41), words(150, 42)
    docs = [(1, " ".join(a + b + c)), (2, " ".join(a + c + b))]
    found = passages.repeated_passages(frame(spark, docs)).collect()
    assert [(r.first_word, r.last_word) for r in found] == [(0, 450)]


def test_every_copy_of_a_passage_is_found(spark):
    notice = words(60, 50)
    docs = [(i, " ".join(w for k in range(3) for w in words(200, 70 + 3 * i + k) + notice)) for i in (1, 2)]
    found = passages.repeated_passages(frame(spark, docs)).collect()
    assert sorted((r.first_word, r.last_word) for r in found) == [(200, 260), (460, 520), (720, 780)]


def test_edited_benchmark_item_is_found(spark):
    item = words(40, 10)
    edited = [w if i % 9 else "changed" for i, w in enumerate(item)]
    docs = frame(spark, [(1, " ".join(words(50, 11) + item)), (2, " ".join(edited + words(50, 12))), (3, " ".join(words(90, 13))), *ODD])
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, ""), (9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()} == {(1, 7), (2, 7)}
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == 1 + len(ODD)


def test_short_benchmark_items_must_occur_whole(spark):
    question = "What is the capital of France?"
    texts = ["Tell me, what is the matter?", f"Quiz: {question} Paris.", "In France we ate well.", "What is the capital of Spain?"]
    docs = frame(spark, [*((i, t) for i, t in enumerate(texts)), *((10 + i, " ".join(words(50, 80 + i))) for i in range(5))])
    benchmark = spark.createDataFrame([(7, question), (8, "France")], "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.by_chance) for r in found) == [(1, 7, False), (1, 8, True), (2, 8, True)]
    assert decontamination.drop_contaminated(docs, benchmark).count() == 8
    assert decontamination.drop_contaminated(docs, benchmark, least_words=1).count() == 7


def test_a_leak_is_found_whatever_the_corpus_size(spark):
    item = "it is one of the most of all in the end"
    few = [(1, f"So {item}, they say.")]
    many = few + [(10 + i, " ".join(random.Random(i).choices(item.split(), k=2000))) for i in range(40)]
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    for docs in (few, many):
        found = {r.doc_id: r.by_chance for r in decontamination.contaminated(frame(spark, docs), benchmark).collect()}
        assert 1 in found
        assert 1 not in {r.doc_id for r in decontamination.drop_contaminated(frame(spark, docs), benchmark).collect()}


def test_languages_of_unseen_texts(spark):
    def text(letters, seed):
        return " ".join(words(30, seed, letters))

    known = spark.createDataFrame([(text("abcde", i), "aa") for i in range(20)] + [(text("vwxyz", i), "vv") for i in range(20)] + [(None, "aa"), ("abc", None)], "text string, lang string")
    model = language.train_language_model(known)
    docs = frame(spark, [(1, text("abcde", 99)), (2, text("vwxyz", 99)), (3, text("abcde", 98) + " " + text("vwxyz", 97)), *ODD])
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert (found[1].lang_pred, found[2].lang_pred) == ("aa", "vv") and 0.4 < found[3].score < 0.6
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902, 904))
    assert 900 not in {r.doc_id for r in language.drop_unidentified(docs, model).collect()}


def test_documents_in_several_languages_stay(spark):
    letters = {"aa": "abcde", "mm": "lmnop", "vv": "vwxyz"}
    known = [(" ".join(words(30, i, s)), name) for name, s in letters.items() for i in range(20)]
    model = language.train_language_model(spark.createDataFrame(known, "text string, lang string"))
    mixed = [w for s, n in zip(letters.values(), (40, 35, 25), strict=True) for w in words(n, 99, s)]
    docs = frame(spark, [(1, " ".join(mixed)), (2, " ".join(words(100, 98, "fghijkqrstu"))), *ODD])
    kept = {r.doc_id for r in language.drop_unidentified(docs, model).collect()}
    assert 1 in kept and not kept & {2, 900, 901, 902, 904}


def test_words_count_in_the_languages_found_in_a_document(spark):
    known = [(" ".join(words(30, i, s)), name) for name, s in (("aa", "abcde"), ("vv", "vwxyz")) for i in range(20)]
    model = language.train_language_model(spark.createDataFrame(known, "text string, lang string"))
    one, other = " ".join(words(60, 99, "abcde")), " ".join(words(60, 98, "vwxyz"))
    stray = known[-1][0].split()[0][:4]
    docs = frame(spark, [(1, one), (2, f"{one} {other}"), (3, f"{one} {stray}")])
    assert {r.doc_id for r in language.drop_unidentified(docs, model, least_share=1.0).collect()} == {1, 2}


def test_toxicity_of_unseen_texts(spark):
    rows = [(i, " ".join(words(40, i) + (["grumblefoo"] if i % 4 == 0 else []))) for i in range(200)]
    docs = frame(spark, rows + ODD)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels)).collect()}
    assert all((found[i] >= 0.3) == (i % 4 == 0) for i in range(120, 200)) and found[900] < 0.3


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_tokens_equal_the_tokenizers(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    texts = [*ODD, (1, "Don't STOP, élan 12 x <|endoftext|>"), (2, "a " * 5000)]
    decoded = tokens.decode_documents(tokens.encode_documents(frame(spark, texts), tokens.default_tokenizer()), tokens.default_tokenizer())
    found = {r.doc_id: r for r in decoded.collect()}
    for i, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert found[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_token_blocks_stay_small():
    texts = [f"{i} " * 500_000 for i in range(10)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(10)), "text": texts})
    blocks = list(tokens._blocks(iter([batch])))
    assert [i for b in blocks for i in b.ids.to_pylist()] == list(range(10))
    assert max(len(b.ids) for b in blocks) <= 5


def test_freed_memory_goes_back_to_the_machine():
    def resident():
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    # The last array stands after the others on the heap, which cannot shrink from its end then.
    arrays = [np.ones(8_000) for _ in range(3_000)]
    last, held = arrays[-1], resident()
    del arrays
    return_memory()
    assert held - resident() > 100e6
    assert last.all()


def test_tokenizers_are_read_once_in_a_worker():
    assert tokens._tokenizer(tokens.default_tokenizer()) is tokens._tokenizer(tokens.default_tokenizer())


def test_archives_give_back_every_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 700)
    pages = [(i, f"http://a.example/{i}", bytes(random.Random(i % 30).randbytes(400))) for i in range(40)] + [(50, None, None), (51, "", b"")]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, payload binary"), str(tmp_path / "w"))
    found = {r.page_id: r for r in warc.read_archives(archives, str(tmp_path / "w")).collect()}
    assert len(found) == len(pages)
    assert all(found[i].refers_to == (i - 30 if i >= 30 else None) for i in range(40)) and found[51].refers_to == 50
    assert all(bytes(found[i].payload) == p for i, _, p in pages[:30]) and found[35].payload_bytes == 400


def test_article_without_its_surroundings(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><header>Site</header><div class='cookie-notice'>We use cookies.</div>"
        "<main><h1>Big &amp; bold</h1><p>First  long paragraph, with <b>bold</b> words and a stop.<p>Short.</p><ul><li>One item, listed here.</li></ul></main>"
        "<aside>More</aside><section id=comments><p>I disagree, entirely.</p></section><script>var a='<p>no</p>'</script><footer>&copy; us.</footer></body>"
    )
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p unclosed")], "page_id long, html string")
    found = {r.page_id: r for r in extraction.extract_main_text(rows).collect()}
    assert found[1].text == "Big & bold\nFirst long paragraph, with bold words and a stop.\nShort.\nOne item, listed here."
    assert found[2].text == found[3].text == found[4].text == "" and found[2].n_chars == 0


def test_article_keeps_all_its_blocks():
    body = "".join(f"<p>Paragraph {i} of the body, which is long, has commas, and goes on for quite a while, as such texts do.</p>" for i in range(9))
    page = f"<body><div><a href=a>Home</a> <a href=b>News</a></div><article><h1>Title</h1><p>Lead.</p><div>{body}<p><a href=c>The report in full</a></p></div></article></body>"
    found = extraction.main_text(page).split("\n")
    assert found[:2] == ["Title", "Lead."] and found[-1] == "The report in full" and len(found) == 12
    unmarked = extraction.main_text(page.replace("article>", "div>")).split("\n")
    assert unmarked == found


def test_article_keeps_parts_with_misleading_names():
    named = "".join(f"<p {n}>Part {n.split('=')[1]} of the article, which is long enough, has commas, and ends here.</p>" for n in (
        "class=byline", "class=legal", "class=related-work", "class=social-history", "id=market-share"))
    found = extraction.main_text(f"<body><nav>Home</nav><article><h1>Title</h1>{named}</article></body>")
    assert found.count("Part ") == 5
    linked = "".join(f"<p><a href={i}>Finding {i}, which is explained on a page of its own, and at length.</a></p>" for i in range(5))
    assert extraction.main_text(f"<body><article>{linked}</article></body>").count("Finding") == 5


def test_article_in_elements_with_misleading_names():
    body = "".join(f"<p>Paragraph {i} of the body, which has commas, and a stop.</p>" for i in range(4))
    talk = "<section id=comments>" + "<article class=comment-body><p>I disagree, entirely, and at length, with all of this.</p></article>" * 9 + "</section>"
    for start, end in (
        ("<article class='post hentry category-legal tag-social'>", "</article>"),
        ("<div class='content has-sidebar'><article>", "</article></div>"),
        ("<div class='share-page'><article class='social'>", "</article></div>"),
        ("<div class='legal'>", "</div>"),
    ):
        found = extraction.main_text(f"<body><div class=menu><p>Home</p></div>{start}{body}{end}{talk}</body>")
        assert found.count("Paragraph") == 4 and "disagree" not in found and "Home" not in found


@pytest.mark.parametrize("page", ["<div>x" * 50_000, "<div class=ad><p>One, two." * 25_000, "<li><ul>" + "<div>" * 25_000 + "<li>a</li>" * 25_000, "<div>" * 25_000 + "</p>" * 25_000])
def test_deeply_nested_pages_take_time_in_proportion_to_their_length(page):
    start = time.process_time()
    extraction.main_text(page)
    # A scan that looks through all open elements takes minutes here.
    assert time.process_time() - start < 10


def test_unclosed_elements_hide_no_text():
    assert extraction.main_text("<article>" + "<div>Some text, and a stop." * 3000).count("Some text") == 3000


def test_empty_tables(spark):
    none = frame(spark, [])
    for found in (minhash.near_duplicates(none), lines.repeated_lines(none), passages.repeated_passages(none), toxicity.score_toxicity(none, toxicity.train_toxicity_model(none, spark.createDataFrame([], "doc_id long, toxic int")))):
        assert found.count() == 0
    assert language.identify_languages(none, language.train_language_model(none.withColumn("lang", F.lit("aa")))).count() == 0
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
