"""Small made-up pages of many layouts whose main content is marked, to train the page model.

An element with ``data-main="1"`` is main text with all that it holds, except
parts marked ``data-main="0"``.
"""

LABELLED_PAGES = [
    """<html><head><title>t</title><style>s</style><script>s</script></head><body>
    <nav><ul><li><a>Home</a></li><li><a>News</a></li><li><a>Sport</a></li><li><a>Mail</a></li></ul></nav>
    <div class="ad">Buy two shoes and get a third one for free today.</div>
    <article data-main="1"><h1>A long day at the harbour of the old town</h1><p>The boats came in before dawn, and the
    fishermen were tired of the wind that had blown all week.</p><p><b>Nobody</b> knew <a>why</a> the light stayed on.</p>
    <p>Short.</p><ul><li>First the nets were mended by hand.</li></ul></article>
    <footer>All rights reserved. <a>Imprint</a></footer></body></html>""",
    """<html><body><header><div class="logo">Paper</div><a>Sign in</a></header>
    <div class="cookie-notice"><p>We use cookies to make this site better for all of our readers.</p><button>OK</button></div>
    <div class="menu"><a>World</a><a>City</a><span>More</span></div>
    <main data-main="1"><h2>What the river leaves behind</h2><p>Every spring the water brings stones, and every summer the
    children carry them back to the bank.</p><blockquote><p>It was never about the stones, she said.</p></blockquote>
    <div class="share" data-main="0"><a>Share this</a></div><table><tr><td>Stones</td><td>12</td></tr></table></main>
    <aside><h3>Most read</h3><ul><li><a>Ten quiet places for the weekend</a></li></ul></aside>
    <section class="comments"><h3>Comments</h3><p>I have lived there for years and never saw a stone like it.</p>
    <form><label>Name</label><input><textarea>Write here</textarea><button>Send</button></form></section>
    <footer><p>Contact us by mail or phone at any time.</p></footer></body></html>""",
    """<html><body><div class="sidebar"><h4>Topics</h4><p>Weather and roads in all parts of the country.</p></div>
    <div class="content" data-main="1"><h1>How to bake bread without a clock</h1><div><p>Flour, water and salt are enough
    if you let the dough rest until it has doubled in size.</p></div><p>Then <i>wait</i> again.</p><pre>oven 230</pre>
    <figure><figcaption>A loaf on the table by the window</figcaption></figure></div>
    <div class="related"><h4>Related</h4><a>Soup for cold days</a></div>
    <div class="newsletter"><p>Get our best stories by mail every Friday.</p><form><input><button>Join</button></form></div>
    <div class="footer"><span>Terms</span></div></body></html>""",
    """<html><body><div class="navigation"><a>Up</a></div><div data-main="1"><h1>Notes from a small station</h1>
    <p>The train stops twice a day, and the one who sells the tickets also feeds the cats that live behind the shed.</p>
    <p>There is a <span>bench</span>, a <strong>clock</strong> and a <em>map</em>.<h2>Winter</h2><p>Snow covers the rails
    for weeks, and then the whole village walks.</p><ol><li>Bring warm boots and a lamp.</li></ol></div>
    <div class="promo"><p>Save half on your first month with the new offer.</p></div>
    <div class="comment"><p>Lovely text, thank you for writing it down for us.</p></div></body></html>""",
    """<html><body data-main="1"><h1>A plain page</h1><p>It has no frame at all, only some words about the
    weather on a hill.</p><p>And a second part that says how the clouds moved on in the evening.</p>
    <p>Then it rained.</p><p>The hill was green again after a single week of rain and sun.</p>
    <div class="footer" data-main="0"><a>Top</a></div></body></html>""",
    """<html><body><div class="top-bar"><a>Start</a><a>Shop</a><a>Help</a></div><div id="wrap"><div class="story" data-main="1">
    <header><h1>Snow on the pass</h1></header><p>It fell all night.</p><p>No one drove.</p>
    <aside data-main="0"><h4>Also read</h4><p>Ten ways to keep your feet warm in a cold winter.</p></aside>
    <div class="advert" data-main="0"><p>New boots are here, and they cost less than you think.</p></div><p>By noon it was gone.</p>
    <div id="comments" data-main="0"><h3>Two comments</h3><ol><li><p>We walked up there last year and it was just as white.</p></li>
    <li><p>Nice.</p></li></ol></div><form data-main="0"><label>Your mail</label><input><button>Send</button></form></div></div>
    <div class="bottom"><p>All rights reserved by the people of the pass.</p><a>Terms</a></div></body></html>""",
    """<html><body><div class="page"><div><a>Home</a> <a>About</a> <a>Archive</a></div><div data-main="1"><h2>Letters from the coast</h2>
    <div>The first letter came in May, and it was wet from the rain on the way.</div><div>The second never came.</div>
    <section><h3>June</h3><p>We sat on the wall and read them <a>aloud</a>.</p></section>
    <nav data-main="0"><a>Older</a><a>Newer</a></nav></div><div><a>Contact</a> <a>Privacy</a> <a>Jobs</a></div></div></body></html>""",
    """<html><body><header class="masthead"><h1>The Daily Post</h1><p>News from the valley since the old days</p></header>
    <section class="main"><article data-main="1"><div class="article-header"><h1>A bridge is built</h1></div><div class="article-body">
    <p>Four men and a crane worked for a week on the new bridge over the stream.</p><figure><img><figcaption>The crane</figcaption></figure>
    <aside class="related" data-main="0"><a>More bridges</a><p>See what else was built in the valley during this year.</p></aside>
    <dl><dt>Length</dt><dd>Nine metres</dd></dl><p>It holds.</p></div><section class="replies" data-main="0"><p>About time, I have
    waited for that bridge for all my life.</p><form><textarea>Reply</textarea><button>Post</button></form></section>
    <footer data-main="0"><a>Print</a><span>Filed under valley</span></footer></article></section>
    <aside><p>The weather will be fine until the end of the week.</p></aside></body></html>""",
    """<html><body><table><tr><td><a>One</a><a>Two</a></td><td data-main="1"><h1>An old page</h1><p>This page was made with tables, as
    all pages were at that time.</p><p>It still works.</p></td></tr></table><form><p>Search this site for what you need</p><input></form>
    <div class="alert"><p>This site will be closed for repairs on the first Sunday of May.</p></div></body></html>""",
]
