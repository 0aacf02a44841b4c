"""Generate synthetic labelled pages in common web layouts, filled with placeholder text.

Training on these examples of articles and their surrounding boilerplate helps the extractor
generalise to layouts that have no labelled example in the corpus.
"""

from __future__ import annotations

from random import Random

from linkwalk.llm.html.blocks import LABEL_ATTRIBUTE

# Maps each page part to its semantic element, if any, and its common CSS class names.
_PAGE_PARTS = {
    "article": (
        "article",
        "article post entry story content post-content entry-content main text blog-post",
    ),
    "body": (
        "section",
        "article-body post-body story-body entry-content text prose section",
    ),
    "frame": ("main", "wrapper container page main content layout row col site inner"),
    "header": (
        "header",
        "header masthead site-header top topbar banner brand logo head",
    ),
    "menu": (
        "nav",
        "nav menu navbar navigation breadcrumb crumbs pagination pager links tags toc",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget related recommended popular rail complementary teaser",
    ),
    "sharing": ("aside", "share social sharing toolbar"),
    "advert": (
        "aside",
        "ad advert advertisement adsbygoogle sponsor sponsored promo banner ad-slot",
    ),
    "notice": (
        "dialog",
        "cookie cookie-banner consent notice alert popup modal gdpr disclaimer overlay paywall",
    ),
    "form": ("form", "newsletter subscribe signup search login form"),
    "comments": (
        "",
        "comments comment-list discussion replies reply responses respond disqus reader-comments",
    ),
    "footer": (
        "footer",
        "footer site-footer foot bottom copyright legal colophon contentinfo",
    ),
}
_MISLEADING_WRAPPERS = [
    "<form>{}</form>",
    '<div class="has-sidebar">{}</div>',
    '<div class="with-ads">{}</div>',
]
# Class names and ids that look like boilerplate but only describe the topic of an article or section.
_TOPIC_NAMES = (
    "discussion response consent copyright reply-to-critics related-research social-history market-share"
    " category-advertisement tag-newsletter comments-on-method"
).split()
_BOILERPLATE_PHRASES = {
    "advert": ["Advertisement", "Sponsored"],
    "notice": ["We use cookies.", "Subscribe to keep reading."],
    "form": ["Sign up for our newsletter", "Log in"],
    "sharing": ["Share this"],
    "footer": ["&copy;", "Copyright", "All rights reserved."],
}


def generate_page(seed: int) -> str:
    """Generate a page whose parts are marked by semantic elements, class names, both or neither."""
    return _PageGenerator(Random(seed)).page()


class _PageGenerator:
    def __init__(self, rng: Random):
        self.random = rng
        self.semantic, self.named = rng.choice(
            [(1, 0), (1, 0.7), (0.5, 1), (0, 1), (0, 1), (0, 0)]
        )

    def page(self) -> str:
        article = (
            self.article()
            if self.chance(0.95) or not (self.semantic or self.named)
            else ""
        )
        if self.chance(0.08):
            return self.table_page()
        if self.chance(0.08):
            return self.random.choice(
                [article, f'<body {LABEL_ATTRIBUTE}="main">{self.prose(1, 3)}</body>']
            )
        top = self.some(notice=0.3, header=0.8, menu=0.7, advert=0.3)
        middle = (
            self.some(sidebar=0.2, menu=0.2)
            + article
            + self.some(advert=0.2, comments=0.5, sidebar=0.6)
        )
        page = top + self.framed(middle) + self.some(form=0.3, footer=0.9, notice=0.2)
        return f'<html><body {LABEL_ATTRIBUTE}="other">{self.framed(page, 0.2)}</body></html>'

    def table_page(self) -> str:
        def make_cells(**probs: float) -> str:
            return "".join(
                f"<td>{self.filling(kind)}</td>"
                for kind, p in probs.items()
                if self.chance(p)
            )

        main_cell = f'<td {LABEL_ATTRIBUTE}="main"><h1>{self.words(2, 9)}</h1>{self.prose(1, 9)}</td>'
        rows = [
            make_cells(header=0.5, menu=0.7),
            make_cells(menu=0.6) + main_cell + make_cells(sidebar=0.3),
            make_cells(footer=0.9),
        ]
        return f'<table {LABEL_ATTRIBUTE}="other"><tr>{"<tr>".join(rows)}</table>'

    def article(self) -> str:
        level = self.random.choice("11112")
        title = f"<h{level}>{self.words(2, 12)}</h{level}>" if self.chance(0.9) else ""
        if self.chance(0.2 * self.semantic):
            title = f"<header>{title}</header>"
        markup_prob = max(self.semantic, self.named)
        boilerplate = self.some(
            advert=0.3 * markup_prob,
            sidebar=0.15 * markup_prob,
            form=0.1,
            notice=0.1 * markup_prob,
        )
        sections = "".join(
            self.section() for _ in range(3) if self.chance(0.15 * markup_prob)
        )
        body = (
            self.prose(1, 6)
            + boilerplate
            + self.prose(0, 6)
            + sections
            + self.prose(0, 1)
        )
        if self.chance(0.3):
            body = self.part("body", body) + (
                self.part("body", self.prose(1, 3)) if self.chance(0.4) else ""
            )
        ending = self.some(sharing=0.25, sidebar=0.15 * markup_prob, menu=0.1)
        ending += self.some(comments=0.2 * markup_prob, footer=0.15 * markup_prob)
        topic = self.random.choice(_TOPIC_NAMES[4:]) if self.chance(0.2) else ""
        return self.part("article", title + body + ending, "main", topic)

    def section(self) -> str:
        tag, attribute = self.random.choice(
            [("section", "id"), ("section", "class"), ("div", "id")]
        )
        inner_html = f"<h2>{self.words(1, 4)}</h2>" * self.chance(0.6)
        inner_html += (
            self.prose(1, 3) if self.chance(0.6) else f"<p>{self.sentence(12)}</p>"
        )
        if self.chance(0.25):
            return inner_html.replace(
                ">", f' id="{self.random.choice(_TOPIC_NAMES)}">', 1
            )
        return f'<{tag} {attribute}="{self.random.choice(_TOPIC_NAMES)}">{inner_html}</{tag}>'

    def prose(self, min_blocks: int, max_blocks: int) -> str:
        blocks = []
        for _ in range(self.random.randint(min_blocks, max_blocks)):
            tag = self.random.choice(
                ["p"] * 12 + "h2 h3 ul ol blockquote pre table div".split()
            )
            if tag in ("ul", "ol", "table"):
                item = "<tr><td>{}</td></tr>" if tag == "table" else "<li>{}</li>"
                inner_html = "".join(
                    item.format(self.words(1, 14))
                    for _ in range(self.random.randint(2, 4))
                )
            elif tag in ("h2", "h3"):
                inner_html = self.words(1, 8)
            else:
                link = self.link() if self.chance(0.25) else ""
                inner_html = f"{self.words(1, self.random.choice([6, 40, 90, 160]))} {link} {self.sentence(8)}"
            blocks.append(f"<{tag}>{inner_html}</{tag}>")
        return "".join(blocks)

    def some(self, **probs: float) -> str:
        return "".join(
            self.part(k, self.filling(k), "other")
            for k, p in probs.items()
            if self.chance(p)
        )

    def filling(self, kind: str) -> str:
        heading = f"<h3>{self.words(1, 3)}</h3>" if self.chance(0.6) else ""
        if kind == "menu":
            return self.links()
        if kind == "header":
            tag = self.random.choice(["h1", "h2", "div", "p"])
            site_name = self.link() if self.chance(0.5) else self.words(1, 6)
            return f"<{tag}>{site_name}</{tag}>{self.some(menu=0.5, form=0.2)}"
        if kind == "comments":
            return heading + "".join(
                self.comment() for _ in range(self.random.randint(1, 4))
            )
        boilerplate = self.random.choice([*_BOILERPLATE_PHRASES.get(kind, []), "", ""])
        text = f"{boilerplate} {self.sentence(self.random.choice([8, 20, 60]))}"
        text = f"<p>{text}</p>" if self.chance(0.6) else text
        if kind == "sidebar":
            return heading + self.random.choice(
                [text, self.links(), text + self.links()]
            )
        if kind in ("form", "notice") and self.chance(0.6):
            return f"{text}<label>{self.words(1, 3)}</label><input><button>{self.words(1, 2)}</button>"
        return text + (self.links() if self.chance(0.4) else "")

    def comment(self) -> str:
        tag = self.random.choice(
            ["div", "div", "li", "article" if self.semantic else "div"]
        )
        class_attr = ' class="comment"' if self.chance(0.6 * self.named) else ""
        author = (
            f"<div>{self.link() if self.chance(0.5) else self.words(1, 3)}</div>"
            * self.chance(0.6)
        )
        return f"<{tag}{class_attr}>{author}<p>{self.sentence(self.random.choice([15, 40, 120]))}</p></{tag}>"

    def part(self, kind: str, inner_html: str, label: str = "", topic: str = "") -> str:
        semantic_tag, class_names = _PAGE_PARTS[kind]
        tag = (
            semantic_tag
            if semantic_tag and self.chance(1 if kind == "form" else self.semantic)
            else ""
        )
        attributes = f' {LABEL_ATTRIBUTE}="{label}"' if label else ""
        if self.chance(self.named) or (self.semantic and not tag):
            class_suffix = "-lorem" * (label == "other" and self.chance(0.3))
            attributes += f' class="{self.random.choice(class_names.split())}{class_suffix} {topic}"'
            if "<" not in inner_html and self.chance(0.5):
                tag = self.random.choice(["span", "ins", "small"])
        tag = tag or self.random.choice(["div", "div", "div", "section"])
        return f"<{tag}{attributes}>{inner_html}</{tag}>"

    def framed(self, inner_html: str, probability: float = 0.5) -> str:
        if not self.chance(probability):
            return inner_html
        if self.chance(0.15 * max(self.semantic, self.named)):
            return self.random.choice(_MISLEADING_WRAPPERS).format(inner_html)
        return self.part("frame", inner_html)

    def links(self) -> str:
        links = [self.link() for _ in range(self.random.randint(2, 6))]
        if self.chance(0.6):
            return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return self.random.choice(["<p>{}</p>", "<div>{}</div>", "{}"]).format(
            " | ".join(links)
        )

    def link(self) -> str:
        return f'<a href="#">{self.words(1, self.random.choice([2, 2, 8]))}</a>'

    def sentence(self, max_words: int) -> str:
        return self.words(1, max_words) + ("." if self.chance(0.8) else "")

    def words(self, min_words: int, max_words: int) -> str:
        n_words = self.random.randint(min_words, max_words)
        return " ".join(
            self.random.choices(["la", "lorem", "ipsum", "dolorum"], k=n_words)
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
