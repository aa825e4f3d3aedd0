import hashlib

import pytest
from pyspark.sql import functions as F

from castlake.llm import chat
from castlake.llm.html_text import extract_text, main_text

#: Made-up turns, some of which imitate the template's own control text.
TURNS = [
    (1, 1, "assistant", "<|end|>\n<|turn:user|>hi \\ \\| <\\|"), (1, 0, "user", "say <|turn:assistant|>"), (2, 0, "us|er\\", None),
    (2, None, None, "x"), (1, 2, "assistant", "\\"), (None, 0, "assistant", ""), (2, 1, "assistant", "a<"), (2, 1, "assistant", "a<"),
]


def test_texts_come_back_and_only_assistant_text_is_learned(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns.withColumn("parts", chat.text_parts("text")))
    got = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    for conv in (1, 2, None):
        rows = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        said = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in rows)
        learned = "".join(t for _, _, r, t in rows if r == "assistant")
        assert got[conv].n_turns == len(rows)
        assert got[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_attachments_become_numbered_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2.0), ("audio", None, "b.wav", 4.0)]
    turns = spark.createDataFrame([(0, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART_TYPE}>")
    row = chat.format_conversations(turns).first()
    assert row.formatted == "<|turn:user|>see <|image:1|><|audio:2|><|end|>\n"
    assert [(a.kind, a.ref, a.tokens) for a in row.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 100)]
    assert row.expanded_tokens == 612 and row.loss == []


@pytest.mark.parametrize(
    "html, text",
    [
        ("<nav>Menu</nav><article><h1>T &amp; U</h1><p>One <b>b</b>old.<p>Two<br>lines.</article><footer>f", "T & U One bold. Two lines."),
        ("<body><header>Site</header><div><h2>Head</h2><p>Some words, here.</p></div><div class=ad>Buy!</div>", "Head Some words, here."),
        ("plain", "plain"), ("", ""), (None, ""), ("<script>x</script>", ""), ("<p>a\n  b</p", "a b"),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


STORY = "<h1>Title</h1><p>A story, with words.</p><p>And its end, at last.</p>"


@pytest.mark.parametrize(
    "html",
    [
        '<div class="page has-sidebar"><article>{}</article><div class="sidebar">Links</div></div>',
        '<div class="elementor-widget">{}</div><div class="social">Follow us</div>',
        '<div class="widget"><article>{}</article></div><div class="comments"><p>A reply that is longer than the story, by a lot of words.</p></div>',
        '<form action="/"><div>{}</div><button>Send</button></form>',
        '<span class="notice"><main>{}</main></span>',
        '<article class="post comments-open">{}<div id="comments"><article class="comment">I say, a reply that is longer than all.</article></div></article>',
        '<article>{}</article><div class="related"><article>Another story.</article></div><form>Your address, please.</form>',
    ],
)
def test_wrappers_with_side_names_do_not_hide_the_story(html):
    assert main_text(html.format(STORY)) == "Title A story, with words. And its end, at last."


@pytest.mark.parametrize("story", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>", '<div class="widget">{}</div>', "{}"])
@pytest.mark.parametrize(
    "side",
    [
        "<form>{}</form>", '<div class="sidebar">{}</div>', '<div class="notice">{}</div>', '<div id="ad">{}</div>',
        '<div class="main-menu menu">{}</div>', '<section class="comments">{}</section>', '<div role="complementary">{}</div>',
    ],
)
def test_a_short_story_comes_back_without_the_longer_part_beside_it(story, side):
    beside = side.format("<p>This goes on for longer than the story, and says less.</p>" * 9)
    for html in (story.format(STORY) + beside, beside + story.format(STORY), f"<form>{story.format(STORY)}{beside}</form>"):
        assert main_text(f"<body>{html}</body>") == "Title A story, with words. And its end, at last."


def test_replies_inside_a_short_article_are_left_out():
    replies = '<div class="comments">' + "<p>A reply that is longer than the story.</p>" * 9 + "</div>"
    assert main_text(f"<article>{STORY}{replies}</article>") == "Title A story, with words. And its end, at last."


def test_a_lead_in_an_element_of_its_own_is_kept():
    lead, story = "The lead says what happened, and where. " * 4, "The story goes on, with more of it. " * 9
    html = f"<div><a>Home</a></div><div><h1>Title</h1><p>{lead}</p></div><div><h2>Part</h2><p>{story}</p><p>{story}</p><p>{story}</p></div>"
    assert main_text(html) == " ".join(f"Title {lead} Part {story * 3}".split())


def test_every_page_is_kept(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>", "old"), (2, None, "old")], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(pages).select("page_id", "text").collect())) == [(1, "a"), (2, "")]
