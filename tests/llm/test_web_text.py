from pyspark.sql import functions as F

from salesmart.llm.web_text import extract_text, main_text

# Sentences made up for the tests.
FIRST = "The old mill at the edge of the village was built by a family that had come from the coast, and it is still in use for grinding the corn of the farms."
SECOND = "In the winter of that year the river was so high that the wheel had to be taken out, which was done by hand and with the help of all the neighbours."
THIRD = "They say that the stones are from a quarry that nobody has been able to find, but it is not known whether this is more than a story for the children."


def test_article_element_with_everything_around_it():
    page = f"""<!doctype html><html><head><title>The mill</title><style>p > a {{}}</style><script>if (a<b) document.write("<p>no</p>")</script></head>
    <body class="no-sidebar"><header><p>The daily news of the village and of all the farms that lie around it, for you and for the others.</p></header>
    <nav><a href="/">Home</a><a href='/x>y'>More</a></nav><div class="cookie-notice">{SECOND}</div>
    <article class="post category-newsletter"><header><h1><a href="#">The  mill</a></h1></header><p title="a > b">{FIRST}<p>Corn &amp; flour.&nbsp;&lt;b&gt;</p>
    <!-- <p>hidden</p> --><blockquote>Xyzzy<br>plugh</blockquote><ul class=related-links><li><a href=a>{THIRD}</a></ul>
    <p hidden>{THIRD}</p><p style="display: none">{THIRD}</p><p>{SECOND}</p><form><label>Your name and all that is to be said</label></form></article>
    <section id="comments"><article class="comment"><p>{THIRD}</p></article></section><aside><article><p>{THIRD}</p></article></aside>
    <div class="sponsored">{THIRD}</div><footer>{THIRD}"""
    assert main_text(page) == "\n".join(["The mill", FIRST, "Corn & flour. <b>", "Xyzzy plugh", SECOND])


def test_rules_decide_where_no_element_names_the_article():
    page = f"""<body><div><a href=1>Home</a> <a href=2>Village</a> <a href=3>Farms</a></div><div>Tuesday</div>
    <div><h2>The mill</h2><div>{FIRST}</div><div>So it was.</div><div>{SECOND}</div></div>
    <table><tr><td>Wheat 12 15 17 Barley 10 11 12 Oats 7 8 9 Rye 5 6 7 Maize 8 9 10 Spelt 11 12 13</td><td>Prices</td></tr></table>
    <div><a href=4>Imprint</a></div></body>"""
    assert main_text(page) == "\n".join(["The mill", FIRST, "So it was.", SECOND])


def test_odd_pages(spark):
    pages = [None, "", "   ", "<nav>menu</nav>", "just text &eacute;", "<p>a < b", "<nav><p>" + FIRST, "<form><main><p>Short.</p></main></form>", "<!-- " + FIRST,
             "<script>" + FIRST, "<p>" + "the mill of " * 200_000 + "</p>", f"<article lang=xx><p>{'zzgr brrk ' * 30}</p></article>"]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    found = [r.text for r in table.select("page_id", extract_text(F.col("html")).alias("text")).orderBy("page_id").collect()]
    assert found == ["", "", "", "", "just text é", "a < b", FIRST, "Short.", "", "", ("the mill of " * 200_000).strip(), ("zzgr brrk " * 30).strip()]
