import itertools
import random

from tripflow.llm import main_text

PAGE = """<html><head><title>T</title><script>var a = "</p><p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a><li><a href=/b>About</a></ul></nav>
<div class="cookie-notice">We use cookies.</div>
<article><h2>A &amp; B</h2><p>First <b>bold</b>
 text.<br>Same block.<p>Short.<div class="ad">Buy now!</div><p>Last &lt;one&gt; with a <a href=/x>link</a> in it.
<form><label>Your mail</label><input></form></article>
<div id="comments"><p>First! Great article, thank you very much for writing it.</p></div>
<footer>&copy; 2020</footer>"""


def test_article_only():
    assert main_text.main_text(PAGE) == "A & B\nFirst bold text. Same block.\nShort.\nLast <one> with a link in it."


def test_pages_without_marked_article():
    text = "This paragraph tells a story at some length, with words enough to look like an article."
    links = "".join(f"<li><a href=/{i}>Entry {i}</a></li>" for i in range(9))
    assert main_text.main_text(f"<div><ul>{links}</ul></div><div><p>{text}</p><p>Yes.</p><p>{text}</p></div>") == f"{text}\nYes.\n{text}"


def test_odd_pages():
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<!-- never closed") == ""
    assert main_text.main_text("2 < 3 is plain text.") == "2 < 3 is plain text."
    many = 20_000
    assert main_text.main_text("<article>" + "<p>Again.</p>" * many).count("Again.") == many
    assert main_text.main_text("<article>" + "<b>" * 3000 + "deep text.") == "deep text."


def test_cut_is_minimal():
    rng = random.Random(12)
    for _ in range(150):
        n = rng.randrange(1, 8)
        ties = [rng.randrange(-9, 10) for _ in range(n)]
        edges = [(a, b, rng.randrange(6)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(side):
            return sum(abs(t) for t, s in zip(ties, side) if (t > 0) != s and t) + sum(c for a, b, c in edges if side[a] != side[b])

        assert cost(main_text.minimum_cut(ties, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))


STORY = "This paragraph tells a story at some length, with words enough to look like an article."


def test_attributes_that_only_mention_a_name_hide_nothing():
    for attributes in ('style="overflow:hidden"', 'title="The hidden cost"', 'class="with-sidebar"', 'class="no-sidebar"', 'class="has-header wide"',
                       'data-id="sidebar"', 'title="display:none explained"', 'class="hidden-gems"'):
        for page in (f"<body {attributes}><article><p>{STORY}</article></body>", f"<html {attributes}><body><p>{STORY}</body></html>",
                     f"<div {attributes}><article><p>{STORY}</article></div>", f"<div {attributes}><p>{STORY}</div>",
                     f"<article {attributes}><p>{STORY}</article>"):
            assert main_text.main_text(page) == STORY, page


def test_hidden_and_outside_elements_stay_out():
    for attributes in ("hidden", 'style="color:red; display: none"', "aria-hidden=true", 'class="wide sidebar"', "id=comments", 'class="site-footer"',
                       'class="cookie-notice"', 'role="navigation"'):
        assert main_text.main_text(f"<article><p>{STORY}</article><div {attributes}><p>{STORY} Not this.</div>") == STORY, attributes
        assert main_text.main_text(f"<article><p>{STORY}<div {attributes}><p>Not this.</div></article>") == STORY, attributes


def test_article_outweighs_the_name_of_its_wrapper():
    for tag in ("article", "main"):
        page = f'<div class="sidebar"><p>Links.</p><{tag}><p>{STORY}<div class="ad">Buy now!</div></{tag}></div>'
        assert main_text.main_text(page) == STORY
        assert main_text.main_text(f"<main><h1>Title</h1>{page}</main>") == f"Title\n{STORY}"
    comments = "<article><p>First! Great article.</p></article>" * 9
    assert main_text.main_text(f'<article><p>{STORY}</article><div class="comments">{comments}</div>') == STORY
    assert main_text.main_text(f'<div class="comments">{comments}</div><article><p>{STORY}</article>') == STORY


def test_forms_around_the_page_are_layout():
    for tag in ("form", "fieldset"):
        assert main_text.main_text(f"<body><{tag}><article><p>{STORY}</article></{tag}></body>") == STORY
        assert main_text.main_text(f"<body><{tag} id=aspnet><nav><a href=/>Home</a></nav><div><p>{STORY}<p>{STORY}</div></{tag}>") == f"{STORY}\n{STORY}"
        assert main_text.main_text(f"<article><p>{STORY}<{tag}><p>Sign here.</{tag}></article><{tag}><p>{STORY} Not this.</{tag}>") == STORY


def test_comments_and_adverts_by_any_name_stay_out():
    for name in ("user-comments", "comments-container", "left-sidebar", "ad-container", "ad-slot", "newsletter-signup-wrapper", "userComments"):
        assert main_text.main_text(f'<article><p>{STORY}<div class="{name}"><p>Not this.</div></article>') == STORY, name
        assert main_text.main_text(f'<article><p>{STORY}</article><div class="{name}"><p>{STORY} Not this.</div>') == STORY, name
    comment = f"<article><p>{STORY} {STORY}</article>"
    assert main_text.main_text(f'<article><p>{STORY}<section class="comments">{comment}</section></article>') == STORY
    for name in ("social-science", "content-with-sidebar", "header-image", "sidebar-layout"):
        assert main_text.main_text(f'<div class="{name}"><p>{STORY}</div>') == STORY, name


def test_texts_of_a_table(spark, tmp_path):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (None, "v", f"<p>{STORY}")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'clash' as text", "1 as n_chars")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    text = main_text.main_text(PAGE)
    got = sorted(map(tuple, main_text.page_texts(spark, str(tmp_path)).collect()), key=repr)
    assert got == sorted([(1, "u", text, len(text))] * 2 + [(2, None, "", 0), (None, "v", STORY, len(STORY))], key=repr)
