"""Web page extraction on pages the model has not seen, and conversations rendered by hand."""

from __future__ import annotations

import itertools
import time

import numpy as np

from tessera.llm import main_text, perspectives


def test_labels_of_held_out_pages():
    model = main_text.block_model()
    pages = list(itertools.islice(main_text.labelled_pages(500), 240, None))  # trained on the first 240
    found = model.decode([main_text._features(blocks) for blocks, _ in pages])
    assert np.mean(np.concatenate([a == y for a, (_, y) in zip(found, pages)])) > 0.98


def test_unclosed_elements_hide_nothing_after_them():
    article = "<article><p>The boat left at noon.</p></article>"
    for before in ("<svg class='i' />", "<svg><path d='M0'/><text>x</text></svg>", "<button>", "<div><object data='x'></div>", "<select>", "<noscript>",
                   "<button><div>Menu</div></button>"):
        for after in ("", "<button>Send</button>", "<svg><title>x</title></svg>", "<script>'<button>'"):
            assert [b.text for b in main_text.leaf_blocks(before + article + after)] == ["The boat left at noon."]
    assert main_text.leaf_blocks("<style>p {}" + article) == []


def test_names_count_at_any_depth():
    # Made-up comments, nested more and more deeply.
    for depth in (1, 5, 8, 40):
        inside = "<div>" * depth + "<p>Nice boat, thank you for the trip!</p>" + "</div>" * depth
        page = f"<article><h1>Boats</h1><p>The boat left at noon.</p></article><div id='comments'>{inside}</div>"
        assert main_text.extract([page], main_text.block_model()) == ["Boats\nThe boat left at noon."]


def test_broken_tags_leave_no_markup():
    # Made-up pages.
    model = main_text.block_model()
    for tag in ('<p class="lead"">', "<p class='lead' '>", '<p "lead">', "<p data-x=a\"b>", "<p class = \"a>b\" id=c>", "<p\n>"):
        assert main_text.extract([f"<article><h1>Boats</h1>{tag}The boat left at noon.</p></article>"], model) == ["Boats\nThe boat left at noon."]


def test_deep_nesting_closes_what_it_opened():
    # Made-up comments after more elements than most pages have.
    for depth in (250, 1000, 20_000):
        page = ("<article><h1>Boats</h1><p>The boat left at noon.</p>" + "<div>" * depth + "</div>" * depth
                + "</article><div id='comments'><p>Nice boat, thank you for the trip!</p></div>")
        assert main_text.extract([page], main_text.block_model()) == ["Boats\nThe boat left at noon."]


def test_broken_pages_take_linear_time():
    for piece in ("<a ", "<!", '<a b="', "<div>", "<p>x", "<div>y", "</b", "<svg><b>", "<button>x"):
        start = time.process_time()
        main_text.leaf_blocks(piece * (1_000_000 // len(piece)))
        assert time.process_time() - start < 30, piece


#: Pages written by hand for this test: markup, and the text a reader would call the article.
HAND_WRITTEN = [
    ("""<!doctype html><html lang=en><head><title>Bread</title><style>.x{color:red}</style></head><body>
     <header class="site-header"><a href=/>My Kitchen</a></header><nav role=navigation><a href=/a>Cakes</a> <a href=/b>Soups</a></nav>
     <main id=content><h1>Slow bread</h1><p>Mix flour, water &amp; salt, and leave the dough alone for a night.</p>
     <h2>Baking</h2><ol><li>Heat the oven.<li>Bake for forty minutes.</ol></main>
     <section id=comments class=comments><h3>2 replies</h3><p>Mine burned.</p><p>Lovely crust!</p></section>
     <footer><small>&copy; My Kitchen. All rights reserved.</small></footer></body></html>""",
     "Slow bread\nMix flour, water & salt, and leave the dough alone for a night.\nBaking\nHeat the oven.\nBake for forty minutes."),
    ("""<body><div class="cookie-banner"><p>We use cookies.</p><button>Accept</button></div><article class="post">
     <h1>A walk by the river</h1><p>We started early, when the <em>mist</em> was still on the water.</p><div class="ad sponsored">Buy shoes!</div>
     <p>By noon we had reached the old mill.</p></article><aside class="sidebar"><h4>Popular</h4><a href=/1>Ten hills</a></aside>
     <form class="newsletter"><label>Join our list</label><input></form></body>""",
     "A walk by the river\nWe started early, when the mist was still on the water.\nBy noon we had reached the old mill."),
]


def test_hand_written_pages():
    assert main_text.extract([page for page, _ in HAND_WRITTEN], main_text.block_model()) == [text for _, text in HAND_WRITTEN]


def test_main_text(spark):
    # Made-up pages.
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
            "<article><h1>Boats &amp; tides</h1><p>The  boat\nleft at <b>noon</b>.<p>It came back.</article>"
            "<div class='comments'><p>Nice boat, thank you!</p></div><footer>&copy; Harbour</footer></body></html>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (3, "u", ""), (4, "u", "<div><!-- x")]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in found) == [
        (1, "Boats & tides\nThe boat left at noon.\nIt came back.", 50), (2, "", 0), (3, "", 0), (3, "", 0), (4, "", 0)]


def test_perspectives(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "be kind"), (1, 1, "ana", "hi"), (1, 2, "ben", None), (1, 1, "ana", "hi"), (1, 3, None, "psst"), (2, 0, "system", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.assistant: r for r in perspectives.render_perspectives(turns).collect()}
    assert set(found) == {"ana", "ben"}
    assert found["ana"].text == ("<|system|>\nbe kind<|end|>\n<|assistant|>\nhi<|end|>\n<|user|>\nben: <|end|>\n<|user|>\npsst<|end|>\n")
    assert [found["ana"].text[a:b] for a, b in found["ana"].masks] == ["hi<|end|>"]
    assert perspectives.render_perspectives(turns.limit(0)).count() == 0


def _rendered(turns: list[tuple], assistant: str) -> list[str]:
    """All parts of one conversation for one speaker, in plain Python."""
    turns = sorted(set(turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] or ""))
    opening = list(itertools.takewhile(lambda t: t[1] == "system", turns[:256]))
    out = []
    for begin in range(0, len(turns), 256):
        text = ""
        for _, who, said in (opening if begin else []) + turns[begin:begin + 256]:
            name = {assistant: "<|assistant|>\n", "system": "<|system|>\n", None: "<|user|>\n"}.get(who, f"<|user|>\n{who}: ")
            text += name + (said or "") + "<|end|>\n"
        out.append(text)
    return out


def test_parts_follow_the_number_of_turns(spark):
    # Made-up chat turns; in the first conversation their numbers are times.
    clock = [(1_700_000_000_000 + 61_000 * i, who, f"at {i}") for i, who in enumerate(["system", "ana", "ben", "ana", None])]
    long = [(-5, "system", "be kind"), (-4, "system", "be brief"), (300, "system", "now be loud")]
    long += [(i, ["ana", "ben", "cem"][i % 3], f"line {i}") for i in range(600)]
    chats = {1: clock, 2: long, None: [(None, "ana", None), (None, "ana", "x"), (2, "ben", "y")]}
    rows = [(c, *t) for c, turns in chats.items() for t in turns]
    found = perspectives.render_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    for conversation, turns in chats.items():
        for speaker in {t[1] for t in turns} - {None, "system"}:
            parts = sorted((r for r in found if (r.conv_id, r.assistant) == (conversation, speaker)), key=lambda r: r.part)
            assert [r.text for r in parts] == _rendered(turns, speaker)
            for r in parts:
                assert "".join(r.text[a:b] for a, b in r.masks).count("<|end|>") == r.text.count("<|assistant|>") == len(r.masks)
                assert r.n_turns == r.text.count("<|end|>")
    assert len(found) == 2 + 3 * 3 + 2
