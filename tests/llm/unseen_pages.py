"""Synthetic pages modeled on common site builders. Use them only to evaluate the extractor, never to tune it."""

import re
from itertools import count

from tests.llm.support import generate_text

# Placeholders specify a word count: [40] is a 40-word article block, and (40) is 40 words of boilerplate.
_TEMPLATES = [
    """<div id="page" class="hfeed site"><header id="masthead"><p class="site-title"><a href=/>(2)</a>
    <p class="site-description">(7)</header><div id="primary"><article class="post-17 hentry">
    <header class="entry-header"><h1 class="entry-title">[6]</h1></header><div class="entry-content"><p>[48]
    <h2 class="wp-block-heading">[4]</h2><p class="has-text-align-left">[71]<ul class="wp-block-list"><li>[9]<li>[12]
    </ul><div class="sharedaddy"><h3>(2)</h3><ul><li><a href=#>(1)</a><li><a href=#>(1)</a></ul></div></div></article>
    <div id="comments"><h2>(4)</h2><ol class="comment-list"><li><p>(55)</ol></div></div>
    <div id="secondary" class="widget-area"><section><h2>(2)</h2><p>(35)</section></div></div>""",
    """<div class="wy-grid"><nav class="wy-nav-side"><ul><li><a href=a>(2)</a><li><a href=b>(3)</a></ul></nav>
    <div role="main" class="document"><section id="search-and-share"><h1>[3]</h1><p>[35]</p>
    <section id="related-work"><h2>[2]</h2><p>[60]</p><div class="highlight"><pre>[14]</pre></div></section>
    <section id="legal-notes"><h2>[2]</h2><p>[41]</p></section></section></div><footer><p>(13)</p></footer></div>""",
    """<app-root><app-header><a href=/>(1)</a> <a href=/n>(1)</a></app-header><app-story><h1>[9]</h1>
    <app-paragraph><p>[52]</p></app-paragraph><app-ad-slot><p>(11)</p></app-ad-slot>
    <app-paragraph><p>[66]</p></app-paragraph></app-story><app-footer>(16)</app-footer></app-root>""",
    """<div class="css-1x9"><a href=/>(1)</a><a href=/w>(1)</a><a href=/s>(1)</a></div><main><article id="story">
    <h1 class="css-88w">[8]</h1><p id="article-summary" class="css-w6y">[22]</p><section name="articleBody">
    <div class="css-53u"><p class="css-at9">[44]</p><p class="css-at9">[38]</p></div>
    <div id="story-ad-1-wrapper"><p>(1)</p></div><div class="css-53u"><p class="css-at9">[57]</p></div></section>
    </article></main><div id="gdpr-banner"><p>(42)</p></div>""",
    """<div id="mw-head"><ul><li><a href=l>(2)</a><li><a href=t>(1)</a></ul></div><div id="content" class="mw-body">
    <h1 id="firstHeading">[2]</h1><div class="mw-parser-output"><p>[80]</p><h2 id="Popular_culture">[2]</h2><p>[64]</p>
    <blockquote><p>[25]</p></blockquote><div role="navigation" class="navbox"><a href=x>(2)</a> <a href=y>(2)</a></div>
    </div></div><ul id="footer-info"><li>(14)<li>(26)</ul>""",
    """<center><font size=2><a href=/>(1)</a> | <a href=g>(2)</a></font></center><h2>[5]</h2><p>[90]<p>[45]<p>[62]
    <hr><address>(6)</address>""",
]


def _render_template(template: str, seeds: count) -> tuple[str, list[str]]:
    article_blocks = []

    def fill_placeholder(match: re.Match) -> str:
        text = generate_text(next(seeds), int(match[2])) + "." * (int(match[2]) > 10)
        article_blocks.extend([text] * (match[1] == "["))
        return text

    return re.sub(r"([\[(])(\d+)[\])]", fill_placeholder, template), article_blocks


UNSEEN_PAGES = [
    _render_template(template, count(100 * index))
    for index, template in enumerate(_TEMPLATES)
]
