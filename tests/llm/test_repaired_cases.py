"""Letters, credentials and page layouts that once went wrong; all texts are made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from revlens.llm import gru, language_id, page_text, personal_data


def test_only_letters_make_a_language(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de")], "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs)
    texts = ["3 × 4 = 12", "१२३", "÷ ¼ ² €", "ＴＨＥ ｃａｔ", "2ª", "漢字", "ⅷ ④"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(rows, model).collect()}
    assert [found[i] == "und" for i in range(len(texts))] == [True, True, True, False, False, False, True]


@pytest.mark.parametrize("links, credentials", [(300, 10), (10, 300)])
def test_links_are_no_credentials_whatever_their_number(spark, links, credentials):
    texts = [f"see url: https://site{i}.example/page/{i * 7}x now" for i in range(links)]
    texts += [f"use password=Zx{i}kQ9w7Lm{i % 7}p now" for i in range(credentials)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marked = {r.doc_id for r in personal_data.personal_data(rows).collect() if "credential" in r.spans}
    assert marked == set(range(links, links + credentials))


def main_texts(spark, pages):
    rows = spark.createDataFrame([(i, "http://host.example/x", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in page_text.extract_main_text(rows).orderBy("page_id").collect()]


def test_a_page_that_its_host_has_twice_keeps_its_text(spark):
    page = "<body><nav>Menu</nav><div><h1>Title</h1><p>The whole story.</p></div></body>"
    assert main_texts(spark, [page, page]) == ["Title\nThe whole story."] * 2


def test_deeply_nested_elements(spark):
    pages = [f"<body><nav>m{i}</nav>{'<div>' * 5000}deep {i}{'</div>' * 5000}<p>after {i}</p></body>" for i in range(3)]
    assert main_texts(spark, pages) == [f"deep {i}\nafter {i}" for i in range(3)]


def test_a_teaser_in_an_article_is_not_the_story(spark):
    pages = [f"<body><div class=story><h1>Title {i}</h1><p>{f'word{i} ' * 60}</p></div><article class=card>More {i}</article></body>"
             for i in range(4)]
    assert all(text.startswith(f"Title {i}\nword{i} word{i}") for i, text in enumerate(main_texts(spark, pages)))


def test_a_notice_repeated_inside_articles_is_template(spark):
    pages = [f"<body><article><h1>Title {i}</h1><div class=box>Read our rules first</div><p>Story {i}</p><p>Thanks</p></article></body>"
             for i in range(5)]
    assert main_texts(spark, pages)[2].split("\n")[:2] == ["Title 2", "Story 2"]


@pytest.mark.parametrize("menu", [
    "<ul>" + "".join(f"<li>Entry {k}</li>" for k in range(300)) + "</ul>",
    "".join(f"<div class=part{k}>Entry {k}</div>" for k in range(150)),
], ids=["texts in one place", "places"])
def test_template_of_any_number_of_parts(spark, menu):
    pages = [f"<body>{menu}<div class=story><h1>Title {i}</h1><p>Story {i}</p></div></body>" for i in range(6)]
    assert main_texts(spark, pages) == [f"Title {i}\nStory {i}" for i in range(6)]


def test_template_in_parts_that_few_pages_have(spark):
    pages = [f"<body><div class=topic{i // 3}>About topic {i // 3}</div><div class=story><h1>Title {i}</h1><p>Story {i}</p></div></body>"
             for i in range(300)]
    assert main_texts(spark, pages) == [f"Title {i}\nStory {i}" for i in range(300)]


def test_a_text_trained_on_alone_takes_few_windows(monkeypatch):
    windows, slopes = [], gru.Network.slopes
    monkeypatch.setattr(gru.Network, "slopes", lambda self, before, *rest: windows.append(before.size) or slopes(self, before, *rest))
    tokens = np.arange(20_000) % 60
    tokens[-1] = 65
    gru.Network(np.full(66, 300)).train(tokens, np.array([0, len(tokens)]))
    assert len(windows) < 100 and sum(windows) >= len(tokens)
