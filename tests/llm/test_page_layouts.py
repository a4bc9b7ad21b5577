"""Main text of pages whose layouts the page model has not seen.  All pages are made up for these tests."""

import time

import pytest

from orderlake.llm.page_text import LABELLED_PAGES, PageModel, main_text

MODEL = PageModel.train(LABELLED_PAGES)
STORY = "<h1>The mill</h1><p>The mill stood still for a hundred years before the new owner came.</p><p>Now it turns.</p>"
TEXT = "The mill\nThe mill stood still for a hundred years before the new owner came.\nNow it turns."
COMMENT = "<p>My grandfather used to work there, and he told us all about the flour.</p>"

LAYOUTS = {
    "comments inside": f"<body><article>{STORY}<div class='comment-list'>{COMMENT}</div></article></body>",
    "aside inside": f"<body><main>{STORY}<aside><h3>Mills</h3><p>A list of all the mills that you can visit in summer.</p></aside></main></body>",
    "form inside": f"<body><article>{STORY}<form><p>Leave your mail and we will write to you</p><input><button>Go</button></form></article></body>",
    "advert between short paragraphs": "<body><article><p>One.</p><p>Two.</p><div class='ad-slot'><p>Cheap flour, only today and only in our shop in town!</p></div><p>Three.</p>"
                                       f"<section id='comments'>{COMMENT}</section></article></body>",
    "unknown names": f"<body><div class='x1'><a href='/'>Home</a><a href='/b'>Blog</a></div><div class='x2'>{STORY}</div><div class='x3'><a>Legal</a> <a>Jobs</a></div></body>",
    "top bar and bottom": f"<body><div class='top-bar'><a>Home</a><span>Search</span></div><div class='post'>{STORY}</div><div class='bottom'>All rights reserved, the mill company</div></body>",
    "header inside": f"<body><header><p>Village paper for all who live here</p></header><article><header>{STORY[:17]}</header>{STORY[17:]}</article></body>",
    "nested frames": f"<body><div><div><div class='entry-content'><div>{STORY}</div></div></div><div class='sidebar'><p>Subscribe to get the paper to your door each week.</p></div></div></body>",
    "cookie dialog": f"<body><div role='dialog' class='cookie-consent'><p>We and our partners store cookies on your device.</p></div><section>{STORY}</section></body>",
    "share and related": f"<body><article>{STORY}<div class='share-buttons'><a>Share</a></div><div class='related-posts'><h4>Related</h4><p>The old bakery opens its doors for one more time.</p></div></article></body>",
    "cut off in a tag": f"<body><article>{STORY}<div class=",
    "upper case and open tags": "<BODY><NAV><A>Home</A></NAV><ARTICLE><H1>The mill</H1><P>The mill stood still for a hundred years before the new owner came.<P>Now it turns.</ARTICLE>",
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_only_the_article_is_kept(name):
    assert main_text(LAYOUTS[name], MODEL) == ("One.\nTwo.\nThree." if name.startswith("advert") else TEXT)


@pytest.mark.parametrize("piece", ["<b>x", "<p><b>x", "<li><span>x", "<div>x", "<a <b", "</i>x"])
def test_time_grows_in_line_with_unclosed_tags(piece):
    def seconds(times):
        start = time.process_time()
        main_text("<div><i>" + piece * times, MODEL)
        return time.process_time() - start

    assert seconds(40_000) < 12 * max(seconds(10_000), 0.02)
