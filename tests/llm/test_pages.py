"""Main text of made-up sites whose articles are known."""

import random

from rulebatch.llm.pages import Page, extract_main_text


def site(host, pages, seed):
    """Pages of one host: its frame carries no telling names; every article is its own."""
    rng = random.Random(seed)
    words = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    frame, bottom = words(8), words(12)
    rows = []
    for i in range(pages):
        blocks = [words(rng.randrange(3, 30)) for _ in range(rng.randrange(1, 6))]
        body = "".join(f"<p>{b.replace(' ', '  ', 1)}" for b in blocks)
        rows.append(
            (f"https://{host}/{i}", f"<html><head><title>x</title></head><body><div class=top><ul><li>{frame}</ul></div>"
             f"<div class='c1'><h1>Title {i} &amp; more</h1>{body}</div><div class=end>{bottom}</div></body></html>",
             "\n".join([f"Title {i} & more", *blocks]))
        )
    return rows


def test_frames_shared_by_a_host_are_cut(spark):
    rows = site("a.example", 40, 1) + site("b.example", 9, 2) + [(None, None, ""), ("nonsense", "", "")]
    frame = spark.createDataFrame(rows, "url string, html string, want string").repartition(4)
    got = extract_main_text(frame.withColumnRenamed("want", "node")).collect()
    assert len(got) == len(rows)
    assert all(r.text == r.node for r in got)
    assert extract_main_text(frame.limit(0)).count() == 0


def test_equal_pages_keep_their_text(spark):
    page = "<body><nav>menu</nav><article><p>same <b>te</b>xt<br>here</article><form>send</form></body>"
    frame = spark.createDataFrame([("http://h/", page)] * 20, "url string, html string")
    assert {r.text for r in extract_main_text(frame).collect()} == {"same text here"}


def test_broken_markup():
    text = lambda source: Page("h", source).text(set())
    assert text("<p>a < b &lt;i&gt; <!-- gone > <p>x --> c<script>if (a<b) '</p>'</script>") == "a < b <i> c"
    assert text('<div title="a > b">one<p>two</div>three</p><!-- open') == "one\ntwo\nthree"
    assert text("<p class='comment'>no</p><aside>no</aside><section id=main>yes</section>") == "yes"
    assert text("<ul><li>a<li>b</ul><style>p{}") == "a\nb"


def texts(spark, sources):
    rows = [(f"https://h.example/{i}", source) for i, source in enumerate(sources)]
    got = extract_main_text(spark.createDataFrame(rows, "url string, html string").repartition(4)).collect()
    return [r.text for r in sorted(got, key=lambda r: int(r.url.rsplit("/", 1)[1]))]


def test_an_article_copied_within_a_host_stays_whole(spark):
    page = "<body><div class=top>Home</div><div class=c1><h1>Title {0}</h1>{1}</div></body>"
    long = [f"Part {i} of the long one" for i in range(30)]
    sources = [page.format(0, "".join(f"<p>{x}</p>" for x in long))] * 300 + [page.format(i, f"<p>Short {i}") for i in (1, 2, 3)]
    assert texts(spark, sources) == ["\n".join(["Title 0", *long])] * 300 + [f"Title {i}\nShort {i}" for i in (1, 2, 3)]


def test_subheadings_of_every_page_stay_and_menus_go(spark):
    page = (
        "<body><div class=wrap><div class=top><ul><li>Home<li>About</ul></div>"
        "<{0}><h1>Dish {1}</h1><h2>Ingredients</h2><p>flour {1}</p><h2>Steps</h2><ul><li>Wash your hands<li>bake {1}</ul></{0}></div>"
    )
    for tag in ("div", "article"):
        want = "Dish {0}\nIngredients\nflour {0}\nSteps\nWash your hands\nbake {0}"
        assert texts(spark, [page.format(tag, i) for i in range(12)]) == [want.format(i) for i in range(12)]


def test_names_do_not_remove_the_text_of_a_page():
    text = lambda source: Page("h", source).text(set())
    aside = "<div class='sidebar'>no</div><div class='a comments'><article>no</article></div>"
    for name in ("content has-sidebar", "elementor-widget-theme-post-content", "widget"):
        assert text(f"<body><div class='{name}'><article><p>yes</article></div></body>") == "yes"
        assert text(f"<body><div class='{name}'><h1>yes</h1><p>all</div><nav>no</nav></body>") == "yes\nall"
    assert text(f"<form id=page><nav>no</nav><main>yes{aside}</main>{aside}</form>") == "yes"
    assert text("<form id=page><nav>no</nav><div>yes</div><div class='sidebar'>no</div></form>") == "yes"
    assert text("<nav>no</nav><footer>no</footer>") == ""
