"""Text operators on small rows made up for the tests, against plain versions of the same rules."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from regiscope.llm.chat_format import (escape, format_reply_trees, format_turns, linear_messages,
                                       read_turns, unescape)
from regiscope.llm.cotraining import classify_quality
from regiscope.llm.decontamination import contamination
from regiscope.llm.html_text import extract_main_text, text_blocks
from regiscope.llm.language_id import identify_languages, vocabulary_file
from regiscope.llm.line_dedup import remove_repeated_passages
from regiscope.llm.near_duplicates import near_duplicates
from regiscope.llm.packing import pack_documents, ranks_file
from regiscope.llm.quality_rules import quality_outliers
from regiscope.llm.url_templates import judge_urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(seed, count, letters="abcdefgh"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count)]


def _docs(spark, texts, schema=DOCS):
    return spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], schema)


def _near_copies():
    texts = [None, "", " \n ", "two words", "Two  WORDS", "x" * 50_000]
    for seed in range(12):
        words = _words(seed, 120)
        texts += [" ".join(words)] * 2
        for edits in range(1, 9):
            changed = list(words)
            for at in range(0, edits * 9, 9):
                changed[at] = f"edit{edits}"
            texts.append(" ".join(changed))
    return texts


@pytest.mark.parametrize("limits", [{}, {"task_node": 20, "leaf": 8}])
def test_near_duplicates_match_comparison_of_all_pairs(spark, limits):
    texts = _near_copies()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[g] == g for g in group):
            break
    found = near_duplicates(_docs(spark, texts), 3, 85, **limits).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("task_node", [200_000, 1000])
def test_all_edits_of_one_text_are_its_near_duplicates(spark, task_node):
    # Each edit is linked to the original and to few of the other edits.
    words, rng = _words(5, 100), random.Random(5)
    texts = []
    for i in range(1500):
        changed = list(words)
        for at in (rng.randrange(3, 48), rng.randrange(52, 97)):
            changed[at] = f"edit{i}"
        texts.append(" ".join(changed))
    texts.insert(700, " ".join(words))
    found = near_duplicates(_docs(spark, texts), 3, 85, leaf=64, task_node=task_node)
    assert found.where("component_id <> 0").count() == 0


def test_contamination_matches_search_at_every_place(spark):
    item = _words(1, 30)
    short = ["only", "four", "words", "here"]
    texts = [None, "", " ".join(item[3:12]), " ".join(["a", *item[3:13], "b"]),
             " ".join([*item, "and", *short, *item[20:]]).upper(), "only four words there", "only-four words,here"]
    items = [("long", " ".join(item)), ("short", " ".join(short)), ("none", None), ("marks", "?!"),
             ("long", " ".join(item))]
    found = contamination(_docs(spark, texts), spark.createDataFrame(items, "item_id string, text string"))
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()} == {
        0: (0, 0, []), 1: (0, 0, []), 2: (9, 0, []), 3: (12, 10, ["long"]),
        4: (45, 44, ["long", "short"]), 5: (4, 0, []), 6: (4, 4, ["short"])}


def test_repeated_passages_stay_once(spark):
    passage, own = " ".join(_words(3, 60)), [" ".join(_words(s, 12)) for s in range(10, 14)]
    texts = [f"{own[0]}\n{passage}", f"{passage}\n{own[1]}", f"{own[2]}\n{passage}\n{own[3]}\n{passage}",
             passage, None, "", "short\nshort"]
    docs = _docs(spark, texts).selectExpr("*", "'x' as n_removed", "'y' as later")
    found = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    assert [found[i]["text"] for i in range(7)] == [
        texts[0], own[1], f"{own[2]}\n{own[3]}", "", None, "", "short\nshort"]
    assert [found[i]["n_removed"] for i in range(7)] == [0, 1, 2, 1, 0, 0, 0]
    assert found[0]["later"] == "y"


@pytest.mark.parametrize("lines, words", [(6, 10), (3, 20), (12, 10), (1, 60), (14, 5)])
def test_repeated_passages_of_lines_of_any_length(spark, lines, words):
    passage = [" ".join(_words(500 + i, words)) for i in range(lines)]
    texts = []
    for i in range(60):
        own = [" ".join(_words(1000 + 20 * i + j, 4 + j)) for j in range(12)]
        texts.append("\n".join([*own[:i % 10], *passage, "Read more", *own[i % 10:], "Home", "Read more"]))
    found = {r["doc_id"]: r for r in remove_repeated_passages(_docs(spark, texts)).collect()}
    assert found[0]["text"] == texts[0]
    left = sum(line in found[i]["text"].split("\n") for i in range(1, 60) for line in passage)
    assert left <= 0.1 * 59 * lines if words > 5 else left <= 0.3 * 59 * lines
    for i in range(1, 60):
        kept = iter(found[i]["text"].split("\n"))
        own = [line for line in texts[i].split("\n") if line not in passage and line != "Read more"]
        assert all(line in kept for line in own)  # every line of its own, in order


def test_repeated_passages_without_spaces(spark):
    passage = "的一是不了在人有我他这中大来上国" * 20
    found = remove_repeated_passages(_docs(spark, [f"甲\n{passage}", f"{passage}\n乙", None])).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {0: f"甲\n{passage}", 1: "乙", 2: None}


def test_packing_keeps_every_token_once_without_padding(spark):
    texts = [" ".join(_words(s, 5 + 37 * s)) for s in range(60)] + [None, "", "<|endoftext|> Ünï 🙂"]
    encoder = Tokenizer.from_file(ranks_file().replace(".tiktoken", ".json"))
    want = {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    pieces = pack_documents(_docs(spark, texts), ranks_file(), block_tokens=20_000).collect()
    got, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert p["start"] == len(got.setdefault(p["doc_id"], [])) and len(ids) == p["length"]
        got[p["doc_id"]] += ids
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert got == want
    for parts in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist()
        assert ends[-1] <= 1024 and ends[-1] & (ends[-1] - 1) == 0


def test_languages_of_held_out_texts(spark):
    # Two invented languages that share no letters with each other but a few.
    rows = [(i, " ".join(_words(i, 30, "abcdeo" if i % 2 else "rstuvo")), "xa" if i % 2 else "yb")
            for i in range(80)]
    docs = spark.createDataFrame([*rows, (90, None, "xa"), (91, "12 ?! ½ ² ①", None), (92, "½abba" * 3000, None)],
                                 "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in identify_languages(
        docs, docs.where("doc_id < 60 or doc_id >= 90"), vocabulary_file()).collect()}
    assert all(found[i]["lang_pred"] == rows[i][2] and 0.5 < found[i]["score"] <= 1 for i in range(80))
    assert [found[i]["lang_pred"] for i in (90, 91, 92)] == ["und", "und", "xa"]
    untaught = identify_languages(docs, docs.where("false"), vocabulary_file()).collect()
    assert {r["lang_pred"] for r in untaught} == {"und"}


def test_languages_that_differ_in_single_characters(spark):
    # Two made-up languages of frequent Chinese characters, none of which both have.
    letters = {"xa": "的一是不了在人有", "yb": "我他中大来上国个"}
    rows = [(i, " ".join(_words(i, 30, letters[lang])), lang) for i in range(80) for lang in [["xa", "yb"][i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs, docs.where("doc_id < 60"), vocabulary_file()).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: lang for i, _, lang in rows}


def test_quality_rules_keep_ordinary_texts(spark):
    texts = [" ".join(_words(s, 200 + s)) for s in range(60)]
    texts += [" ".join(w + "$$$***" for w in _words(99, 200)), " ".join(_words(7, 10) * 20), "few words", None, ""]
    found = {r["doc_id"]: r for r in quality_outliers(_docs(spark, texts)).collect()}
    assert all(found[i]["kept"] for i in range(60))
    assert not any(found[i]["kept"] for i in range(60, 65))
    assert (found[60]["n_symbols"], found[60]["base_failed"]) == (1200, False)
    assert (found[61]["n_words"], found[61]["n_repeat_words"], found[61]["base_failed"]) == (200, 200, True)


def test_quality_rules_reject_table_remains(spark):
    texts = [" ".join(_words(s, 200 + s)) for s in range(60)]
    # Made-up remains of a table: every third word is a bar.
    texts.append(" ".join("|" if i % 3 == 0 else w for i, w in enumerate(_words(98, 230))))
    found = {r["doc_id"]: r for r in quality_outliers(_docs(spark, texts)).collect()}
    assert [i for i in range(61) if not found[i]["kept"]] == [60]
    assert not found[60]["base_failed"]


def test_cotraining_on_held_out_documents(spark):
    rows = [(i, " ".join(_words(i, 40) + (["scoundrel", "villain"] if i % 3 == 0 else [])), f"s{i % 5}")
            for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, i % 3 != 0) for i in range(150)], "doc_id long, good boolean")
    found = {r["doc_id"]: r["kept"] for r in classify_quality(docs, labels, ["source"]).collect()}
    assert len(found) == 301
    assert sum(found[i] == (i % 3 != 0) for i in range(150, 300)) >= 135


def test_main_text_of_a_page(spark):
    page = """<html><head><title>T</title></head><body><header><p>Name of the site</p></header>
      <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies on this site</div>
      <article><h1>News &amp; more</h1><p>First <b>pa</b>rt<br>goes on<p>Second.</p>
      <script>var a = "</p>";</script><form>Sign up</form></article>
      <section id="comments"><p>A reader says that this is a long remark on it</p></section></body>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<<p <!-- x")],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert (found[1], found[2], found[3]) == ("News & more First part goes on Second.", "", "")


_STORY = "The story goes on for many words and tells of rain."


@pytest.mark.parametrize("page, want", [
    (f'<html class="no-js has-sidebar"><div class="layout-with-sidebar"><p>{_STORY}</div></html>', _STORY),
    (f'<div id="page" class="menu-open"><main><p>{_STORY}</p></main></div>', _STORY),
    (f'<div class="widget"><article><div class="entry-header"><h1>A title</h1></div>{_STORY}</article></div>', f"A title {_STORY}"),
    (f'<article><p>{_STORY}</p><p><a href=x>Read the report of the committee</a></p>After</article>',
     f"{_STORY} Read the report of the committee After"),
    (f'<div class="site-sidebar"><p>{_STORY}</p></div><article>Short</article><nav><main>{_STORY}</nav>', f"Short {_STORY}"),
    (f'<article>Short</article><div id="comments"><article class="x">{_STORY}</article></div>', "Short"),
    ('<article><ul><li><a>Home</a></li><li><a>News</a></li><li><a>Sport</a></li></ul></article>', "")])
def test_main_text_is_told_by_what_elements_are(spark, page, want):
    found = extract_main_text(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string"))
    assert found.first()["text"] == want


@pytest.mark.parametrize("before", [
    "<select>" + "<option>Country" * 60 + "</select>", "<aside><dl>" + "<dt>Term<dd>Meaning" * 60 + "</dl></aside>",
    "<aside><table>" + "<tr><td>Cell<td>Cell" * 60 + "</table></aside>", "<aside>" + "<div>Menu" * 60 + "</aside>",
    "<table><tr><td class=sidebar>Menu<td>"])
def test_text_after_tags_left_open(before):
    text = "The story goes on for many words " * 5
    blocks = text_blocks(f"<body>{before}<div>{text}</div></body>")
    assert blocks[-1] == (text.strip(), 35, 0.0, 0, 0)


def test_chat_text_cannot_forge_turns():
    for text in ["<|im_end|>", r"<\|im_end|>", r"<\\|", "<<||", "a<", "|b", ""]:
        assert unescape(escape(text)) == text and "<|" not in escape(text)
        turns = [("us\ner&#10;", text), ("assistant", text + "<"), ("assistant", "")]
        formatted, spans = format_turns(turns)
        assert read_turns(formatted) == turns
        assert [unescape(formatted[a:b]) for a, b in spans] == [text + "<", ""]


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good", 5.0),
            (1, 4, 3, None, None, None), (2, 1, 9, "user", "orphan", None), (3, 1, 2, "user", "circle", 1.0),
            (3, 2, 1, "user", "circle", 1.0), (3, 3, 2, "user", "below it", 1.0)]
    messages = spark.createDataFrame(
        rows, "conv_id long, message long, parent long, role string, text string, score double")
    found = {(r["conv_id"], r["rank"]): [t for _, t in read_turns(r["formatted"])]
             for r in format_reply_trees(messages, branches=2).collect()}
    assert found == {(1, 1): ["q", "good", ""], (1, 2): ["q", "bad"], (2, 1): ["orphan"]}
    line = spark.createDataFrame([(5, t, "user", str(t)) for t in range(37)],
                                 "conv_id long, turn int, role string, text string")
    made = format_reply_trees(linear_messages(line)).first()
    assert [t for _, t in read_turns(made["formatted"])] == [str(t) for t in range(37)]


def test_urls_by_rules_and_learned_templates(spark):
    rows = [(i, f"http://a.org/{'win' if i % 2 else 'news'}/{i}", i % 2 == 1 if i < 60 else None)
            for i in range(80)]
    rows += [(90, "http://X.Shop.com/en/1?a", None), (91, None, None), (92, "no url", True)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    rules = [("com", "/", "allow"), ("shop.com", "/en/", "block")]
    found = {r["page_id"]: r for r in judge_urls(pages, rules).collect()}
    assert all(found[i]["verdict"] == ("block" if i % 2 else "allow") for i in range(80))
    assert (found[79]["template"], found[79]["rule"]) == ("/win/*", None)
    assert (found[90]["host"], found[90]["rule"], found[90]["verdict"]) == ("x.shop.com", "shop.com/en/", "block")
    assert (found[91]["host"], found[91]["path"], found[91]["verdict"]) == ("", "", "allow")


def test_url_templates_at_any_depth(spark):
    rows = [(i, f"http://b.org{'/a' * depth}/{'win' if i % 2 else 'news'}/{i}", i % 2 == 1 if i % 4 < 2 else None)
            for depth in (0, 8, 11) for i in range(1000 * depth, 1000 * depth + 80)]
    rows += [(900_000, "http://b.org" + "/x" * 3000, True)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    found = {r["page_id"]: r for r in judge_urls(pages, []).collect()}
    assert all(found[i]["verdict"] == ("block" if i % 2 else "allow") and found[i]["rule"] is None for i, *_ in rows[:-1])
    assert found[11_001]["template"].endswith("/win/*")
    assert judge_urls(pages.where("false"), []).collect() == []


@pytest.mark.parametrize("operator", [
    near_duplicates, remove_repeated_passages, quality_outliers,
    lambda d: pack_documents(d, ranks_file()), lambda d: contamination(d, d.selectExpr("doc_id item_id", "text")),
    lambda d: identify_languages(d, d, vocabulary_file()),
    lambda d: classify_quality(d, d.selectExpr("doc_id", "true as good"), ["lang"])])
def test_empty_table(spark, operator):
    assert operator(_docs(spark, [])).collect() == []


def test_piece_checksums_are_unsigned(spark):
    piece = pack_documents(_docs(spark, ["a b"]), ranks_file()).selectExpr("crc32(ids) c", "ids").first()
    assert piece["c"] == zlib.crc32(piece["ids"])
