import os
import random
import re
from html import unescape

from recordflow.llm.html import START, best_run, extract_text, learn_weights, main_text


def test_articles_of_held_out_pages(spark, sf_dir):
    pages = spark.read.parquet(os.path.join(sf_dir, "pages.parquet"))
    weights = learn_weights(pages.where("page_id % 5 = 0"))
    for r in pages.where("page_id % 5 <> 0").collect():
        article = re.search("<article>(.*?)</article>", r.html, re.S)[1].replace("<br>", " ")
        blocks = (" ".join(unescape(re.sub("<[^>]*>", "", b)).split())
                  for b in re.split("</?(?:p|h1)>", article))
        assert main_text(r.html, weights) == "\n\n".join(b for b in blocks if b)


def test_what_stands_around_and_amid_the_text_is_left_out():
    html = """<title>T</title><body><div class="top menu"><a href=x>Home</a></div><div id=main>
      <h2>Big  title</h2><p>One two three four<br>five &amp; six &eacute; seven.<script>x="<p>no"</script>
      <div class="ad">buy now</div><p>Nine ten eleven twelve.</div>
      <div class="comments"><p>great post</div><form>Search this</form><footer>End</footer>"""
    assert main_text(html, START) == "Big title\n\nOne two three four five & six é seven.\n\n" \
                                     "Nine ten eleven twelve."


def test_a_long_box_does_not_cut_the_text():
    lead, ending = "lead " * 30, "end " * 12
    links = "".join(f"<li><a href=/{k}>Story {k}</a></li>" for k in range(60))
    html = f"<p>{lead}</p><div class=related><ul>{links}</ul></div><p>{ending}</p>"
    for weights in (START, {k: 2 * w if ":" in k else w for k, w in START.items()}):
        assert main_text(html, weights) == f"{lead.strip()}\n\n{ending.strip()}"


def test_wrappers_named_after_what_they_hold_are_no_boxes():
    text = "One two three four five."
    for page in ("<body class='has-sidebar no-comments'><p>{}</p>",
                 "<div class='page with-sidebar'><p>{}</p></div>",
                 "<body class=menu id=nav><p>{}</p>",
                 "<div class='layout sidebar'><h1></h1><article class=post><p>{}</p></article></div>",
                 "<div id=menu-wrap><form action=x><main><p>{}</p></main></form></div>"):
        html = page.format(text) + "<div class=main-sidebar>Read this as well</div>"
        assert main_text(html, START) == text


def test_articles_keep_their_headlines_and_closing_links():
    html = """<header><h1>The Site</h1></header><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul>
      <article><header class=entry-header><h1>Head line</h1></header><p>Some words of text.</p>
      <p><a href=/more>Read the report</a></p><ul><li><a href=/1>First source</a></li>
      <li><a href=/2>Second source</a></li></ul><div class=comments><article>Nice!</article></div></article>
      <ul><li><a href=/a>About us</a></li><li><a href=/t>Terms</a></li></ul><footer>Address</footer>"""
    assert main_text(html, START).split("\n\n") == [
        "Head line", "Some words of text.", "Read the report", "First source", "Second source"]
    plain = "<div class=entry-header><h1>Head line</h1></div><p>See <a href=/x>that page</a>"
    assert main_text(plain, START) == "Head line\n\nSee that page"


def test_weights_follow_the_labels(spark):
    def learnt(around):
        pages = [(around + f"<article><p>{'word ' * n}</p></article>" + around,) for n in range(40, 60)]
        return learn_weights(spark.createDataFrame(pages, "html string"))

    assert learnt("<p>a b c d</p>" * 3)["text:block"] < START["text:block"]
    assert learnt("") == START


def test_best_run_equals_a_search_over_all_runs():
    made = random.Random(1)
    for _ in range(500):
        values = [made.choice([-3, -2, -1, 0, 1, 2]) for _ in range(made.randrange(12))]
        first, last = best_run(values)
        assert sum(values[first:last]) == max(sum(values[i:j]) for i in range(len(values) + 1)
                                              for j in range(i, len(values) + 1))


def test_odd_pages(spark):
    broken = ["<b>x" * 20_000, '<a href="' * 20_000, "<" * 50_000, "<!-" * 20_000, "</p></p>", "plain"]
    pages = spark.createDataFrame([(i, None, h) for i, h in enumerate([None, "", *broken])],
                                  "page_id int, url string, html string")
    rows = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert len(rows) == 8 and rows[0] == rows[1] == rows[6] == "" and rows[7] == "plain"
    assert extract_text(pages.limit(0)).count() == 0
