"""Synthetic labelled pages for bootstrapping an extractor before hand-labelled data is available.

Each page combines an article with typical site boilerplate in a common layout. The markup uses semantic tags,
descriptive class names, opaque class names or none of these. Words are random because the extractor ignores vocabulary.
"""

from functools import partial
from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.columns import map_values

# Maps each page section to its semantic tag and common class names.
_PAGE_SECTIONS = {
    "header": ("header", ("header", "masthead", "site-header")),
    "menu": ("nav", ("menu", "main-nav", "breadcrumbs")),
    "notice": ("div", ("cookie-notice", "alert", "newsletter")),
    "advert": ("div", ("ad", "sponsored", "promo")),
    "frame": ("main", ("wrapper", "container", "site-content", "layout with-sidebar")),
    "article": ("article", ("post", "story", "main-content", "text")),
    "heading": ("header", ("entry-header", "title")),
    "section": ("section", ("body", "entry-content", "chapter")),
    "sidebar": ("aside", ("sidebar", "related", "widget")),
    "comments": ("section", ("comments", "discussion", "replies")),
    "comment": ("article", ("comment", "item", "post")),
    "footer": ("footer", ("footer", "site-footer", "copyright")),
}


def generate_synthetic_pages(spark: SparkSession, num_pages: int = 400) -> DataFrame:
    """Generate a deterministic DataFrame of pages with ``html`` and ``main_text`` columns."""
    page = map_values(
        F.col("id"), lambda: generate_synthetic_page, "html string, main_text string"
    )
    return spark.range(num_pages).select(page.alias("page")).select("page.*")


def generate_synthetic_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of the page generated from ``seed``."""
    generator = _PageGenerator(Random(seed))
    return generator.page(), "\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, rng: Random):
        self.main_blocks: list[str] = []
        self._random = rng
        self._style = rng.choice(["semantic", "named", "anonymous"])
        self._has_classes = self._chance(0.6)
        self._paragraph = rng.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<br>"], [8, 1, 1]
        )[0]
        self._longest = rng.choice(
            [40, 120] if self._style == "anonymous" else [2, 10, 40, 120]
        )

    def page(self) -> str:
        if self._chance(0.1):
            content = (
                self._main(20)
                if self._chance(0.4)
                else self._some(0.5, self._title) + self._body()
            )
            return "<div>" * self._random.choice([0, 0, 1, 5]) + content
        if self._style == "anonymous" and self._chance(0.3):
            top, side, bottom = (
                self._some(0.6, self._links, self._stray) for _ in range(3)
            )
            return f"<table><tr><td>{top}<tr><td>{side}<td>{self._title()}{self._body()}<tr><td>{bottom}</table>"
        top = self._some(
            0.6, self._header, self._menu, self._notice, self._advert
        ) + self._some(0.15, self._stray)
        # Sidebars and comments may be unmarked only outside the article; inside, they would look like its sections.
        build_sidebar = partial(self._sidebar, is_marked=self._chance(0.8))
        build_comments = partial(
            self._comments, is_marked=self._chance(0.6), has_authors=self._chance(0.5)
        )
        middle = (
            self._some(0.2, build_sidebar)
            + self._article()
            + self._some(0.4, build_comments, build_sidebar)
        )
        bottom = self._some(0.2, self._form, self._advert, self._stray) + self._some(
            0.8, self._footer
        )
        page = (
            top
            + (self._part("frame", middle) if self._chance(0.5) else middle)
            + bottom
        )
        return self._random.choices(["{}", "<div>{}</div>"], [2, 1])[0].format(page)

    def _article(self) -> str:
        title = self._some(0.85, self._title)
        title = (
            self._part("heading", title + self._some(0.3, self._summary))
            if self._chance(0.2)
            else title
        )
        num_sections = self._random.choice([0, 0, 0, 1, 3])
        body = (
            "".join(self._part("section", self._body()) for _ in range(num_sections))
            or self._body()
        )
        boilerplate = self._some(0.15, self._menu, self._form, self._comments)
        if self._style != "anonymous":
            boilerplate += self._some(0.15, self._footer, self._sidebar)
            if self._chance(0.12):
                return title + body + boilerplate
        return self._part("article", title + body + boilerplate)

    def _title(self) -> str:
        return f"<h1>{self._main(12)}</h1>"

    def _summary(self) -> str:
        return f"<p>{self._main(30)}</p>"

    def _body(self) -> str:
        blocks = []
        for _ in range(self._random.choice([1, 2, 3, 5, 8, 30])):
            blocks.append(
                self._paragraph.format(
                    self._main(self._random.choice([4, self._longest, self._longest]))
                )
            )
            blocks.append(
                self._some(0.2, self._insert)
                + self._some(0.03, self._advert, self._notice)
            )
        return "".join(blocks)

    def _insert(self) -> str:
        outer_tag, inner_tag = self._random.choice(
            [("ul", "li"), ("ol", "li"), ("dl", "dd"), ("blockquote", "p")]
        )
        if self._chance(0.15):
            rows = (
                f"<tr><{cell_tag}>{self._main(3)}<{cell_tag}>{self._main(3)}"
                for cell_tag in ("th", "td", "td")
            )
            return f"<table>{''.join(rows)}</table>"
        if self._chance(0.4):
            return f"<{outer_tag}>{''.join(f'<{inner_tag}>{self._main(15)}' for _ in range(3))}</{outer_tag}>"
        tag = self._random.choice(
            ["h2", "h2", "h3", "h4", "pre", "blockquote", "figcaption"]
        )
        return f"<{tag}>{self._main(10)}</{tag}>"

    def _header(self) -> str:
        template = self._random.choice(
            ["<div>{}</div>", "<h1>{}</h1>", '<h1><a href="/">{}</a></h1>', "<p>{}</p>"]
        )
        return self._part(
            "header", template.format(self._words(4)) + self._some(0.5, self._menu)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _notice(self) -> str:
        return self._part(
            "notice", f'{self._words(25)} <a href="/">{self._words(3)}</a>'
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._random.choice(["{}", '<a href="/">{}</a>']).format(self._words(20)),
        )

    def _sidebar(self, is_marked: bool = True) -> str:
        inner_html = self._some(0.6, self._links, self._stray) + self._some(
            0.3, self._teaser, self._teaser
        )
        return self._part(
            "sidebar", f"<h3>{self._words(3)}</h3>{inner_html}", is_marked
        )

    def _teaser(self) -> str:
        return f'<div><h4><a href="/">{self._words(8)}</a></h4><p>{self._words(35)}</p></div>'

    def _comments(self, is_marked: bool = True, has_authors: bool = True) -> str:
        num_posts = self._random.choice([1, 2, 4, 15])
        posts = [f"<p>{self._words(60)}</p>" for _ in range(num_posts)]
        if has_authors:
            posts = [f"<div>{self._words(3)}</div>{post}" for post in posts]
        if has_authors or self._chance(0.5):
            posts = [self._part("comment", post) for post in posts]
        heading = f"<h3>{self._words(2)}</h3>" if self._chance(0.7) else ""
        return self._part("comments", heading + "".join(posts), is_marked)

    def _form(self) -> str:
        return f"<form>{self._stray()}<label>{self._words(2)}<input></label></form>"

    def _footer(self) -> str:
        return self._part("footer", self._stray() + self._some(0.5, self._links))

    def _stray(self) -> str:
        max_words = 25 if self._style == "anonymous" or self._chance(0.7) else 300
        return self._random.choice(["<p>{}</p>", "<div>{}</div>", "{}"]).format(
            self._words(max_words)
        )

    def _links(self) -> str:
        links = [
            f'<a href="/">{self._words(5)}</a>'
            for _ in range(self._random.randint(2, 7))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _part(self, section: str, inner_html: str, is_marked: bool = True) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        if self._style == "anonymous" or not is_marked:
            class_name = (
                f"c{list(_PAGE_SECTIONS).index(section)}" if self._has_classes else ""
            )
            return f'<div class="{class_name}">{inner_html}</div>'
        has_class_name = self._style == "named" or section in (
            "notice",
            "advert",
            "comments",
        )
        tag = "div" if self._style == "named" else tag
        return f'<{tag} class="{self._random.choice(class_names) if has_class_name else ""}">{inner_html}</{tag}>'

    def _main(self, max_words: int) -> str:
        """Generate and record a block of main text, sometimes wrapping its trailing words in a link."""
        self.main_blocks.append(text := self._words(max_words))
        *plain_words, link_text = text.split(" ", self._random.randrange(max_words))
        return (
            " ".join([*plain_words, f'<a href="/">{link_text}</a>'])
            if self._chance(0.15)
            else text
        )

    def _words(self, max_words: int) -> str:
        lengths = self._random.choices(
            range(1, 10), k=self._random.randint(1, max_words)
        )
        return " ".join(
            "".join(self._random.choices(ascii_lowercase, k=length))
            for length in lengths
        )

    def _some(self, probability: float, *builders) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
