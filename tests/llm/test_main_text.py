import random
from html import escape

from aerostat.llm.main_text import Weights, article_text, count_page, learn_weights, with_article_text

WORDS = "river stone <cloud> light & harbour \"winter\" field über naïve song".split()


def made_up_blocks(rng: random.Random) -> list[str]:
    return [" ".join(rng.choices(WORDS, k=rng.choice([1, 4, 30]))) for _ in range(rng.randint(1, 6))]


def marked_page(title: str, blocks: list[str], rng: random.Random) -> str:
    """A made-up page that marks its article; the class ``zett`` is found outside articles alone."""
    body = "".join(f"<p>{escape(b)}" + rng.choice(["</p>", "", "<br>"]) for b in blocks)
    return (f'<!DOCTYPE html><html><head><title>{escape(title)}</title><script>if (a<b) t="</p><article>";</script></head><body class="has-sidebar">'
            f'<nav><ul><li><a href="/">Home<li>News</ul></nav><div class="zett">Rain is expected today</div><article><h1>{escape(title)}</h1>'
            f'{body}</article><footer>&copy; Some site</footer>')


def plain_page(title: str, blocks: list[str], rng: random.Random) -> str:
    """The same without any mark, with an advert amid the article and comments behind it."""
    body = [f"<p>\n  {escape(b)}\n</p>" for b in blocks]
    body.insert(rng.randrange(len(body) + 1), '<div class="ad-box"><div>Buy <b>now</b></div> and save</div>')
    return (f'<html><body><header><div>My paper</div></header><div id="zett">Rain is expected today</div><div class="story"><h2>{escape(title)}</h2>'
            f'{"".join(body)}</div><form action="x"><p>Your name</p></form><section class="readerComments"><p>{escape(" ".join(WORDS))}</p></section>'
            f'<div role="navigation">more</div><!-- <p>hidden</p> --></body></html>')


def test_pages_with_and_without_marks():
    rng, weights = random.Random(1), Weights()
    for _ in range(200):
        count_page(marked_page(" ".join(rng.choices(WORDS, k=3)), made_up_blocks(rng), rng), weights)
    for _ in range(300):
        title, blocks = " ".join(rng.choices(WORDS, k=3)), made_up_blocks(rng)
        for page in (marked_page, plain_page):
            assert article_text(page(title, blocks, rng), weights) == "\n".join([title, *blocks])
    # The class has to be learnt.
    assert "Rain" in article_text(plain_page(title, blocks, rng), Weights())


def test_best_stretch():
    weights = Weights()
    weights.tags_outside["li"] = 10_000
    links = "<li>one</li>" * 5
    text = article_text(f"<div>{links}<p>the words of the article go on here</p><p>and here</p>{links}</div>", weights)
    assert text == "the words of the article go on here\nand here"


def test_odd_markup():
    weights = Weights()
    for html, text in [("", ""), ("<p></p>", ""), ("no tags &amp; all", "no tags & all"), ("a < b and 1<2", "a < b and 1<2"), ("<nav>menu", ""),
                       ('<p title="a>b">x\n\t y&nbsp;z</p>', "x y z"), ("<p>x<script>alert(1)", "x"), ('<p title="open>text</p>', "text"),
                       ("<P>One<BR>two<P>Th<b>re</b>e", "One two\nThree"), ("<nav>menu<article><p>found</p></article>", "found"),
                       ("<p class='ad'>buy<p>text", "text"), ("<ul><li>a</li><li>b</li></ul>", "a\nb"), ("x<!-- never closed <p>y", "x"),
                       ("<article><header><h1>Title</h1></header><p>Text</p></article>", "Title\nText")]:
        assert article_text(html, weights) == text, html
    assert len(article_text("<p>" + "word " * 1_000_000, weights)) == 4_999_999


def test_table_of_pages(spark):
    rng = random.Random(3)
    made = [(i, ["title", *made_up_blocks(rng)]) for i in range(60)]
    rows = [(i, marked_page(b[0], b[1:], rng), "old") for i, b in made] + [(60, None, "old"), (None, "<p>no id</p>", None), (5, "<p>again</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, Text string").repartition(4)
    weights = learn_weights(pages, max_pages=50)
    assert weights.names_outside["zett"] == 50 * 4 and weights.tags_inside["h1"] == 100
    found = with_article_text(pages, weights)
    assert found.columns == ["page_id", "html", "text"]
    expected = [(i, "\n".join(b)) for i, b in made] + [(60, ""), (None, "no id"), (5, "again")]
    assert sorted(map(tuple, found.select("page_id", "text").collect()), key=str) == sorted(expected, key=str)
    assert with_article_text(pages.limit(0), learn_weights(pages.limit(0))).count() == 0
