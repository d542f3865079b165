"""Operators on single texts, against plain brute-force versions.  All texts are made up for the test."""

from __future__ import annotations

import os
import random
import re

import pytest
from tokenizers import Tokenizer

from revlane.llm import token_counts
from revlane.llm.chat_format import format_conversations, known_role
from revlane.llm.decontaminate import Scanner, find_passages
from revlane.llm.html_text import extract_main_text
from revlane.llm.license_texts import LICENSE_TEXTS
from revlane.llm.licenses import Template, scan_licenses
from revlane.llm.texts import alnum_words, ship_package
from revlane.llm.token_counts import PrefixCounts, count_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_token_counts_of_every_prefix_match_the_library():
    counter = PrefixCounts(open(VOCABULARY, encoding="utf-8").read())
    library = Tokenizer.from_file(VOCABULARY)
    size = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    parts = ["'", "re", "ll", " ", "  ", "\n", "a", "the", "é", "日本", "😀", "12", "!", "--", "<|endoftext|>", "<", "|>", "hello", "'ve"]
    random.seed(3)
    measured = {}
    for _ in range(300):
        text = "".join(random.choice(parts) for _ in range(random.randint(0, 10)))
        counts = [size(text[:n]) for n in range(len(text) + 1)]
        assert counter.prefixes(text) == counts
        for budget in (0, 2, 5):
            fit = max(n for n, tokens in enumerate(counts) if tokens <= budget)
            assert counter.measure(text, budget) == (counts[-1], fit)
            measured[text, budget] = (counts[-1], fit)
    for budget in (0, 2, 5):
        texts = [text for text, b in measured if b == budget]
        assert list(counter.measure_all(texts, budget)) == [measured[text, budget] for text in texts]


def test_long_words_do_not_fill_the_memory(monkeypatch):
    monkeypatch.setattr(token_counts, "MEMORY_LETTERS", 5000)
    counter = PrefixCounts(open(VOCABULARY, encoding="utf-8").read())
    library = Tokenizer.from_file(VOCABULARY)
    random.seed(4)
    texts = ["".join(random.choices("abcXYZ012", k=1500)) for _ in range(30)]
    for text, (tokens, _) in zip(texts, counter.measure_all(texts, 100)):
        assert tokens == len(library.encode(text, add_special_tokens=False).ids)
        for kept in (counter.words, counter.spaced):
            assert sum(map(len, kept)) <= 5000


def test_token_counts_of_odd_rows(spark):
    rows = count_tokens(docs(spark, [None, "", "a b"]).withColumnRenamed("doc_id", "n_tokens_id"), open(VOCABULARY).read(), 1).collect()
    assert [(r.n_bytes, r.n_tokens, r.fit_chars) for r in rows] == [(0, 0, 0), (0, 0, 0), (3, 2, 1)]


def brute_passages(text, items, window=13):
    words, hit, found = alnum_words(text), set(), set()
    for item, value in items:
        own = alnum_words(value)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("window", [13, 4, 1])
def test_passages_match_brute_force(spark, window):
    random.seed(5)
    make = lambda n: " ".join(random.choice(["Ab", "c,", "dé", "e-f", "9"]) for _ in range(n))
    items = [(i, make(random.choice([0, 2, 5, 20, 40]))) for i in range(12)] + [(12, None), (13, "!?")]
    texts = [None, "", "...", *(f"{make(10)} {random.choice(items[:12])[1].upper()} {make(10)}" for _ in range(40))]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    for row in find_passages(docs(spark, texts), bench, window=window).collect():
        assert (row.n_words, row.n_hit, row["items"]) == brute_passages(row.text, items, window)
        assert row.contaminated == (row.n_hit > 0 and 20 * row.n_hit >= row.n_words)
        inside = [w for s in row.spans for w in alnum_words(row.text[s.start : s.end])]
        assert len(inside) == row.n_hit
    assert find_passages(docs(spark, ["a"]), bench.limit(0)).first().n_hit == 0


def test_half_a_million_windows_are_found_in_one_scan():
    random.seed(6)
    words = [f"w{i}" for i in range(100_000)]
    items = [(str(i), " ".join(random.choices(words, k=62))) for i in range(10_000)]
    scanner = Scanner(items, 13)
    text = " ".join(" ".join(items[i][1].split()[i % 40 : i % 40 + 13]) + " , other" for i in range(0, 10_000, 7))
    ranges, found = scanner.scan(alnum_words(text))
    assert found == sorted(str(i) for i in range(0, 10_000, 7))
    assert ranges == [(14 * k, 14 * k + 13) for k in range(len(found))]


def test_license_templates_and_places(spark):
    template = Template("under the [new] license {2} end")
    accepts = lambda text: template.accepts(text.encode().split(), 0)
    assert accepts("under the license end") and accepts("under the new license a b end")
    assert not accepts("under the old license end") and not accepts("under the license a b c end") and not accepts("under the")
    rows = scan_licenses(docs(spark, [None, "x MIT License, mit-license", "Licensed under the Apache License, Version 2.0."])).collect()
    assert (rows[0].n_words, rows[0].first_word, rows[0].labels) == (0, None, "")
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].labels, rows[1].score) == (2, 1, 3, "mit", 0.5)
    assert (rows[2].base_labels, rows[2].labels, rows[2].score) == ("apache", "apache,notice:apache-2.0", 1.0)


def filled(template: str) -> list[str]:
    """The words of a license text with its optional words left out and two words for each free region."""
    return re.sub(r"\[[^\]]*\]", "", re.sub(r"\{1\}", "http", re.sub(r"\{(?!1\})\d+\}", "Example Holders", template))).split()


def test_license_texts_are_told_apart(spark):
    random.seed(2)
    texts = {label: filled(text) for label, text in LICENSE_TEXTS.items()}
    found = scan_licenses(docs(spark, ["Some code. " + " ".join(words) + " More." for words in texts.values()])).orderBy("doc_id").collect()
    assert [{x for x in r.labels.split(",") if x.startswith("text:")} for r in found] == [{label} for label in texts]
    changed = []
    for label, words in texts.items():
        for at in random.sample([i for i, w in enumerate(words) if w not in ("Example", "Holders", "http") and alnum_words(w)], 12):
            changed.append(" ".join([*words[:at], "otherwise", "changed", *words[at + 1 :]]))
    for row in scan_licenses(docs(spark, changed)).collect():
        assert "text:" not in row.labels, changed[row.doc_id]


def test_page_text(spark):
    page = (
        "<html><head><title>t</title><script>'</p>'</script></head><body><nav><p>Menu</p></nav><div class='ad'>Buy</div>"
        "<article><h1>A &amp; B</h1><p>one\n two<br>three<p>four <b>five</article><div class=comments><p>me too</div><footer>f</footer></body>"
    )
    rows = extract_main_text(
        spark.createDataFrame([(1, "http://a.example/x", page), (2, None, None), (3, "bad", "<p>only"), (4, "", "")], "page_id int, url string, html string")
    ).collect()
    texts = {r.page_id: r.text for r in rows}
    assert texts == {1: "A & B\n\none two three\n\nfour five", 2: "", 3: "only", 4: ""}
    assert all(r.n_chars == len(r.text) for r in rows)


def page_text(spark, *pages):
    rows = [(i, "http://a.example/x", page) for i, page in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    return [r.text.split("\n\n") for r in found.orderBy("page_id").collect()]


def test_page_text_around_the_longest_part(spark):
    long, short = "long text " * 50, "short section " * 5
    page = f"<article><h1>Title</h1><p>intro<div class=body><p>{long}</div><section><p>{short}</section></article>"
    links = "<div><a href=a>one more page</a> <a href=b>and another one</a></div>"
    want = ["Title", "intro", long.strip(), short.strip()]
    assert page_text(spark, f"<body>{page}</body>", f"<body>{links}{page}{links}</body>") == [want, want]


def test_page_text_in_wrappers_with_noisy_names(spark):
    text, more = "<article><p>" + "long text " * 50 + "</article>", "<div class='cookie-notice'>We use cookies</div><div hidden>secret</div><p style='display: none'>gone</p>"
    wrappers = ["class='content has-sidebar'", "style='overflow:hidden'", "aria-hidden='false'", "class=widget", "id=search", "data-state='hidden'"]
    pages = [f"<body>{more}<div {w}>{text}</div></body>" for w in wrappers]
    pages.append(f"<body><div class=widget><p>{'long text ' * 50}</div></body>")
    assert page_text(spark, *pages) == [[("long text " * 50).strip()]] * len(pages)


def test_page_text_leaves_out_noise_with_compound_names(spark):
    text = "long text " * 50
    names = "right-sidebar site-footer comment-list comments-area ad-container cookie-bar main-menu siteHeader".split()
    noise = "".join(f"<div class='{name}'><p>{name} {'more words ' * 8}</div>" for name in names)
    comment = f"<ol class=comment-list><li><article class='comment-body'><p>{text * 2}</article></ol>"
    headed = f"<div class='entry-header'><h1>Title</h1></div><p>{text}"
    pages = [
        f"<body>{noise}<article>{headed}</article>{noise}</body>",
        f"<body><div class='main-content has-sidebar'>{headed}</div>{noise}</body>",
        f"<body><main><article class=post>{headed}</article>{comment}</main></body>",
        f"<body><div><article>{headed}</article><div><p>{'beside the article ' * 9}</div></div></body>",
    ]
    assert page_text(spark, *pages) == [["Title", text.strip()]] * len(pages)
    assert page_text(spark, f"<body>{comment}</body>") == [[(text * 2).strip()]]


def test_chat_repair(spark):
    turns = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c"), (1, 2, "assistant", "c"),
             (2, 0, "assistant", "x"), (3, None, None, None)] + [(4, i, ("user", "Bot")[i % 2], str(i)) for i in range(600)]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    rows = {(r.conv_id, r.part): r for r in format_conversations(df).collect()}
    assert rows[1, 0].text == "<|user|>\na\nb\n<|end|>\n<|assistant|>\nc\n<|end|>\n"
    assert (rows[1, 0].cost, rows[1, 0].repairs, rows[1, 0].n_turns) == (0.5, ["merge"], 3)
    assert rows[2, 0].repairs == ["insert:user"] and rows[2, 0].cost == 1
    assert rows[3, 0].text.endswith("<|assistant|>\n\n<|end|>\n")
    whole = "".join(rows[4, part].text for part in range(rows[4, 0].n_parts))
    assert rows[4, 0].n_parts == 3 and whole.count("<|end|>") == 600 and sum(rows[4, p].cost for p in range(3)) == 0
    assert known_role(" Human ") == "user" and known_role("tool") is None


def test_chat_parts_are_bounded_without_ids_or_numbers(spark):
    turns = [(None, i % 3, "user", f"a{i}") for i in range(700)] + [(5, None, "user", f"b{i}") for i in range(600)] + [(6, 1000 * i, "user", "c") for i in range(3)]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string").repartition(7)
    rows = sorted(format_conversations(df).collect(), key=lambda r: (str(r.conv_id), r.part))
    assert [(r.conv_id, r.n_parts, r.n_turns) for r in rows] == [
        (5, 3, 256), (5, 3, 256), (5, 3, 88), (6, 1, 3), (None, 3, 256), (None, 3, 256), (None, 3, 188)
    ]
    lines = "".join(r.text for r in rows if r.conv_id is None).split("\n")
    assert [t for t in lines if t.startswith("a")] == [t for _, _, t in sorted((n, r, t) for c, n, r, t in turns if c is None)]
