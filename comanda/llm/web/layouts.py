"""Generate labelled synthetic training pages for users who have no training data.

The content model uses structure and text length but never wording, so placeholder articles in
common page layouts are enough. Pages use three markup styles (semantic tags, descriptive class
names or neither), so the model learns from text density and position as well as from names.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Semantic tag and common class names for each part of a page.
_LAYOUT_PARTS = {
    "wrapper": (
        "div",
        "wrapper|container|page|row|site-content|layout has-sidebar|content-wrap",
    ),
    "main": ("main", "main|content|primary|main-content|col-8"),
    "article": (
        "article",
        "article|post|entry|story|content|blog-post|post has-comments",
    ),
    "title": ("header", "entry-header|post-head|headline"),
    "body": ("section", "entry-content|article-body|post-text|story-body|prose"),
    "masthead": ("header", "header|masthead|site-header|topbar|banner|top"),
    "menu": ("nav", "menu|nav|navbar|main-menu|breadcrumbs|pagination"),
    "notice": (
        "dialog",
        "cookie-notice|consent|alert|notice|modal|cookie-banner|banner",
    ),
    "advert": ("aside", "ad|ads|advert|sponsored-content|promo|ad-container|banner"),
    "links": ("aside", "related|share|social|tags|related-posts|more-stories"),
    "sidebar": ("aside", "sidebar|side|widget-area|right-rail|secondary"),
    "widget": ("section", "widget|box|card|text-widget"),
    "comments": (
        "section",
        "comments|comment-list|discussion|responses|post-comments|reviews",
    ),
    "comment": ("article", "comment|reply|comment-body|item|post"),
    "signup": ("form", "newsletter|subscribe|search|login"),
    "footer": (
        "footer",
        "footer|site-footer|colophon|bottom|legal|page-footer|entry-footer",
    ),
}

# Per markup style: (probability of a semantic tag, probability of a descriptive class name).
_STYLES = ((0.9, 0.2), (1, 0.2), (0.6, 0.9), (0, 1), (0, 1), (0.4, 0), (0, 0), (0, 0))

# Classes that describe the surrounding layout rather than the element itself.
_MISLEADING_CLASSES = (
    "sidebar-left",
    "comments-open",
    "header-large",
    "nav-fixed",
    "ads-on",
    "footer-big",
)


def generate_synthetic_pages(
    spark: SparkSession, count: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` pages as ``(html, text)``, where ``text`` is the article text.

    The output is deterministic for a given ``seed``.
    """

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [
                generate_page(f"{seed}/{page_id}")
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch(
                [list(column) for column in zip(*pages)], ["html", "text"]
            )

    return spark.range(count).mapInArrow(generate_batches, "html string, text string")


def generate_page(seed: str) -> tuple[str, str]:
    """Return the HTML and article text of one synthetic page."""
    generator = _PageGenerator(random.Random(seed))
    return generator.page(), "\n\n".join(generator.blocks)


class _PageGenerator:
    """Generate one page in document order, recording its article text in ``blocks``."""

    def __init__(self, rng: random.Random) -> None:
        self.blocks: list[str] = []
        self._draw = rng
        self._tagged, self._named = rng.choice(_STYLES)
        self._paragraph = rng.choice(["p"] * 7 + ["div"])
        self._verbosity = rng.choice([8, 25, 40, 40, 70])
        self._length = rng.choice([1, 2, 4, 8, 16])
        self._nesting = rng.choice([0.1, 0.3, 0.3, 0.6])
        self._serial = 0

    def page(self) -> str:
        if self._chance(0.1):
            self._nesting = self._draw.choice([0, 0.5, 0.9])
            fragment_builders = [
                self._article,
                self._section,
                partial(self._kept, "span", 30),
            ]
            return self._wrapped(self._draw.choice(fragment_builders)())
        header = self._some(masthead=0.7, menu=0.7, notice=0.3, advert=0.3)
        main = self._some(
            article=0.97, links=0.2, comments=0.45, signup=0.15, advert=0.1
        )
        if self._chance(0.5):
            main = self._part(
                "main", self._some(menu=0.2, advert=0.1, notice=0.05) + main
            )
        sidebar = self._some(sidebar=0.5)
        columns = (sidebar, main) if self._chance(0.4) else (main, sidebar)
        footer = self._some(advert=0.2, footer=0.9, notice=0.2)
        if not self._tagged and self._chance(0.2):
            return f"<table><tr><td>{header}<tr><td>{'<td>'.join(columns)}<tr><td>{footer}</table>"
        body = self._wrapped(header + self._wrapped("".join(columns)) + footer)
        return f"<form>{body}</form>" if self._chance(0.03) else body

    def _article(self) -> str:
        title = self._some(title=0.75)
        sections = [
            self._section() for _ in range(self._draw.choice([1, 1, 1, 2, 2, 3]))
        ]
        if self._chance(0.4):
            sections = [
                self._wrapped(self._part("body", section)) for section in sections
            ]
        article = title + "".join(
            section + self._interruption(0.3) for section in sections
        )
        article += self._some(links=0.2)
        if self._named:
            article += self._some(footer=0.2, comments=0.15)
        if self._tagged and not self._named:
            return f"<article>{article}</article>"
        return article if self._chance(0.1) else self._part("article", article)

    def _title(self) -> str:
        title = self._kept(self._draw.choice(["h1"] * 6 + ["h2"]), 7)
        return self._part("title", title) if self._chance(0.2) else title

    def _section(self) -> str:
        parts = [self._kept("h2", 5) if self._chance(0.4) else ""]
        parts.append(
            f"<hr>{self._kept('span', self._verbosity)}" if self._chance(0.1) else ""
        )
        for _ in range(self._draw.randint(1, self._length)):
            parts.append(
                self._kept(
                    self._paragraph, 2 if self._chance(0.12) else self._verbosity
                )
            )
            parts += [self._some(feature=0.2), self._interruption(0.15)]
        return "".join(parts)

    def _interruption(self, probability: float) -> str:
        """Randomly generate boilerplate to embed in the article.

        Without descriptive class names, only a form is distinguishable from article content.
        """
        named_builders = [
            self._advert,
            self._advert,
            self._notice,
            self._links,
            self._sidebar,
        ]
        builders = (
            [self._signup, *named_builders] if self._named else [self._signup, str, str]
        )
        return self._draw.choice(builders)() if self._chance(probability) else ""

    def _feature(self) -> str:
        tag = self._draw.choice(
            "ul ol table blockquote figure pre h2 h3 span a".split()
        )
        rows = range(self._draw.randint(2, 5))
        if tag == "a":
            self.blocks.append(self._filler(6))
            return f"<p><a>{self.blocks[-1]}</a></p>"
        if tag in ("ul", "ol"):
            inner = "".join(self._kept("li", 7) for _ in rows)
        elif tag == "table":
            inner = "".join(
                f"<tr>{self._kept('td', 2)}{self._kept('td', 3)}" for _ in rows
            )
        elif tag == "blockquote":
            inner = self._kept(self._draw.choice(["p", "span"]), 20)
        elif tag == "figure":
            inner = self._kept("figcaption", 10)
        else:
            return self._kept(tag, 6 if tag.startswith("h") else 25) + "<hr>"
        return f"<{tag}>{inner}</{tag}>"

    def _masthead(self) -> str:
        site_name = self._block(
            self._draw.choice(["h1", "div", "span", "p"]), 3, self._chance(0.5)
        )
        tagline = self._blurb(12) if self._chance(0.4) else ""
        return self._part(
            "masthead", site_name + tagline + self._some(menu=0.5, signup=0.1)
        )

    def _menu(self) -> str:
        return self._part("menu", self._link_list(1))

    def _links(self) -> str:
        links = self._link_list(self._draw.choice([1, 7]))
        return self._part("links", self._some(heading=0.6) + links)

    def _notice(self) -> str:
        return self._part(
            "notice", self._blurb(20) + self._block("a", 2) * self._chance(0.4)
        )

    def _advert(self) -> str:
        num_words = self._draw.choice([6, 20, 50])
        return self._part("advert", self._blurb(num_words, linked=self._chance(0.3)))

    def _sidebar(self) -> str:
        widgets = []
        for _ in range(self._draw.choice([1, 1, 2, 3])):
            inner = self._link_list(4) if self._chance(0.55) else self._blurb(35)
            inner = self._some(heading=0.6) + inner
            widgets.append(self._part("widget", inner) if self._chance(0.5) else inner)
        return self._part("sidebar", "".join(widgets) + self._some(advert=0.3))

    def _comments(self) -> str:
        has_byline, linked, as_list, unwrapped = map(
            self._chance, (0.6, 0.5, 0.2, 0.25)
        )
        # Without a semantic tag, class name or byline, comments would look like an article section
        # but have the opposite label.
        has_byline = has_byline or not (self._tagged or self._named)
        num_words = self._draw.choice([10, 25, 70])
        entries = []
        for _ in range(self._draw.randint(1, 6)):
            entry = (self._block("div", 3, linked) if has_byline else "") + self._blurb(
                num_words
            )
            entries.append(
                entry if as_list or unwrapped else self._part("comment", entry)
            )
        thread = f"<ol><li>{'<li>'.join(entries)}</ol>" if as_list else "".join(entries)
        return self._part(
            "comments", self._some(heading=0.6) + thread + self._some(signup=0.3)
        )

    def _signup(self) -> str:
        has_label = self._chance(0.6)
        intro = self._blurb(30) if not has_label or self._chance(0.5) else ""
        form = f"<form>{self._some(heading=0.2)}{intro}{self._block('label', 2) * has_label}</form>"
        return self._part("signup", form) if self._chance(0.3) else form

    def _footer(self) -> str:
        links = self._link_list(2) if self._chance(0.5) else ""
        return self._part("footer", links + self._blurb(30 if self._named else 12))

    def _heading(self) -> str:
        return self._block(self._draw.choice(["h2", "h3", "h4"]), 2)

    def _blurb(self, num_words: int, linked: bool = False) -> str:
        tag = self._draw.choice(["p", "p", "span", "div"])
        count = self._draw.choice([1, 1, 1, 3])
        return "".join(self._block(tag, num_words, linked) for _ in range(count))

    def _link_list(self, num_words: int) -> str:
        tag = self._draw.choice(["li", "li", "li", "span", "span", "div", "p"])
        sep = " | " if tag == "span" and self._chance(0.5) else " "
        items = sep.join(
            self._block(tag, num_words, True) for _ in range(self._draw.randint(2, 6))
        )
        return f"<ul>{items}</ul>" if tag == "li" else items

    def _part(self, role: str, inner: str) -> str:
        semantic_tag, class_names = _LAYOUT_PARTS[role]
        tag = semantic_tag if self._chance(self._tagged) else "div"
        is_descriptive = (
            self._chance(self._named) or self._named and tag in ("div", "section")
        )
        css_class = (
            self._draw.choice(class_names.split("|"))
            if is_descriptive
            else f"c{self._draw.randrange(99)}"
        )
        if role in ("wrapper", "main", "article"):
            css_class += (
                f" {self._draw.choice(_MISLEADING_CLASSES)}"
                if is_descriptive and self._chance(0.15)
                else ""
            )
        elif (
            is_descriptive
            and inner.count("<") == 2
            and "<span>" in inner
            and self._chance(0.6)
        ):
            tag = "p"
        return f'<{tag} class="{css_class}">{inner}</{tag}>'

    def _wrapped(self, inner: str) -> str:
        while self._chance(self._nesting):
            use_table = not self._tagged and self._chance(0.15)
            inner = (
                f"<table><tr><td>{inner}</table>"
                if use_table
                else self._part("wrapper", inner)
            )
        return inner

    def _kept(self, tag: str, num_words: int) -> str:
        """Generate an article block, sometimes with a link, and record its text in ``blocks``."""
        text = self._filler(num_words)
        link_text = self._filler(3) if self._chance(0.15) else ""
        self.blocks.append(f"{text} {link_text}".strip())
        return f"<{tag}>{text} <a>{link_text}</a></{tag}>"

    def _block(self, tag: str, num_words: int, linked: bool = False) -> str:
        text = self._filler(num_words)
        return f"<{tag}><a>{text}</a></{tag}>" if linked else f"<{tag}>{text}</{tag}>"

    def _filler(self, num_words: int) -> str:
        """Return placeholder text, unique within the page, about as long as ``num_words`` words."""
        self._serial += 1
        return f"{self._serial}".ljust(
            round(6 * num_words * self._draw.lognormvariate(0, 0.7)), "x"
        )

    def _some(self, **probabilities: float) -> str:
        """Generate each named part with its given probability, in argument order."""
        selected = [
            name
            for name, probability in probabilities.items()
            if self._chance(probability)
        ]
        return "".join(getattr(self, f"_{name}")() for name in selected)

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability
