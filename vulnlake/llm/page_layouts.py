"""Synthetic annotated pages with random layouts, for training main-text extraction without hand-labelled data.

The text is filler. Only the properties that the features capture vary: a page's sections, their sizes, order and
nesting, and whether a section is identified by a semantic tag, by a class name or not at all.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vulnlake.llm.dom import KEYWORDS_BY_CUE, LABEL_ATTRIBUTE

_SEMANTIC_TAGS = dict(
    content="article",
    header="header",
    menu="nav",
    footer="footer",
    sidebar="aside",
    form="form",
)
_FILLER_TEXT = (
    "lorem ipsum dolor sit amet, sed do eiusmod tempor ut labore et dolore magna aliqua. "
    * 60
)


class _PageBuilder:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.tag_share, self.name_share = self.random.choice(
            [(1, 1), (0.7, 0.9), (0, 1), (0, 0.85), (0, 0), (1, 0)]
        )
        self.opaque_names = self.random.choice([1, 50])

    def _maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self.random.random() < probability else ""

    def _some(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(
            render() for _ in range(self.random.randint(min_count, max_count))
        )

    def _words(self, min_chars: int, max_chars: int) -> str:
        return _FILLER_TEXT[
            : round(min_chars * (max_chars / min_chars) ** self.random.random())
        ]

    def _tagged(self, tags: str, min_chars: int, max_chars: int) -> str:
        tag = self.random.choice(tags.split())
        text = self._words(min_chars, max_chars)
        return f"<{tag}>{text}</{tag}>"

    def _box(
        self,
        cue: str | None,
        inner_html: str,
        is_main: bool = True,
        force_name: bool = False,
    ) -> str:
        class_index = self.random.randrange(self.opaque_names)
        tag = "section" if class_index % 4 == 3 else "div"
        class_name = f"x{class_index}"
        if cue in _SEMANTIC_TAGS and self.random.random() < self.tag_share:
            tag = _SEMANTIC_TAGS[cue]
        elif cue and (force_name or self.random.random() < self.name_share):
            class_name = self._maybe(0.2, lambda: "post-") + self.random.choice(
                KEYWORDS_BY_CUE[cue].split()
            )
        label_attr = "" if is_main else f' {LABEL_ATTRIBUTE}="0"'
        num_wrappers = self.random.choices([0, 1, 2, 12], [90, 6, 3, 1])[0]
        return f'{"<div>" * num_wrappers}<{tag} class="{class_name}"{label_attr}>{inner_html}</{tag}>{"</div>" * num_wrappers}'

    def _link(self, max_chars: int = 16) -> str:
        return f'<a href="/">{self._words(3, max_chars)}</a> '

    def _links(self, max_chars: int = 16) -> str:
        if self.random.random() < 0.3:
            return self._some(2, 8, lambda: f"{self._link(max_chars)}| ")
        return (
            "<ul>"
            + self._some(1, 8, lambda: f"<li>{self._link(max_chars)}</li>")
            + "</ul>"
        )

    def _blurb(self) -> str:
        return self._some(
            1, 2, lambda: self._tagged("p span span div", 8, 400)
        ) + self._maybe(0.3, self._link)

    def _teasers(self) -> str:
        cue = self.random.choice([None, "content"])
        return self._some(
            1,
            4,
            lambda: self._box(
                cue, f"<h3>{self._link(60)}</h3>{self._tagged('p', 30, 300)}"
            ),
        )

    def _comments(self) -> str:
        tag = self.random.choice(["div", "li", "article"])
        class_name = self._maybe(self.name_share * 0.7, lambda: "comment")
        cue = self.random.choice([None, "content"])
        has_author = self.random.random() < 0.8

        def render_comment() -> str:
            body = self._some(1, 2, lambda: self._tagged("p", 20, 900))
            body = self._tagged("b h4 div", 5, 30) * has_author + (
                self._box(cue, body) if cue else body
            )
            return f'<{tag} class="{class_name}">{body}{self._maybe(0.4, self._link)}</{tag}>'

        comments = self._some(1, 7, render_comment)
        return f"<ol>{comments}</ol>" if tag == "li" else comments

    def _part(self, cue: str, force_name: bool = False) -> str:
        """Render one boilerplate section."""
        renderers_by_cue = {
            "menu": [self._links],
            "social": [self._links],
            "header": [
                self._links,
                lambda: self._tagged("h1 div p", 5, 40) + self._parts(menu=0.6),
            ],
            "footer": [self._blurb, lambda: self._links() + self._blurb()],
            "sidebar": [
                self._teasers,
                self._blurb,
                lambda: self._links(70),
                lambda: self._blurb() + self._links(40),
            ],
            "form": [
                lambda: self._maybe(0.7, self._blurb)
                + self._tagged("label button", 4, 30)
            ],
            "comments": [self._comments],
        }
        title = self._maybe(
            0.6 if cue in ("sidebar", "comments") else 0.1,
            lambda: self._tagged("h2 h3 h4", 6, 30),
        )
        return self._box(
            cue,
            title + self.random.choice(renderers_by_cue.get(cue, [self._blurb]))(),
            False,
            force_name,
        )

    def _parts(self, force_name: bool = False, **probabilities: float) -> str:
        return "".join(
            self._part(cue, force_name)
            for cue, probability in probabilities.items()
            if self.random.random() < probability
        )

    def _block(self, paragraph_template: str, max_chars: int) -> str:
        def render_paragraph() -> str:
            link_suffix = self._maybe(
                0.2, lambda: f" {self._link(30)}<em>{self._words(20, 200)}</em>"
            )
            return paragraph_template.format(
                self._words(self.random.choice([3, 40, 40]), max_chars) + link_suffix
            )

        def render_table_row() -> str:
            return (
                "<tr>" + self._some(2, 3, lambda: self._tagged("td", 2, 40)) + "</tr>"
            )

        def render_boilerplate_paragraph() -> str:
            class_name = self.random.choice(
                KEYWORDS_BY_CUE[
                    self.random.choice(["advert", "hidden", "notice", "social"])
                ].split()
            )
            return f'<p class="{class_name}" {LABEL_ATTRIBUTE}="0">{self._words(10, 600)}</p>'

        renderer_weights = {
            render_paragraph: 30,
            render_boilerplate_paragraph: 1,
            lambda: self._tagged("h2 h3", 8, 70): 3,
            lambda: "<ul>"
            + self._some(2, 5, lambda: self._tagged("li", 6, 250))
            + "</ul>": 2,
            lambda: f"<blockquote>{self._tagged('p span pre', 30, 500)}</blockquote>": 2,
            lambda: f"<table>{self._some(2, 4, render_table_row)}</table>": 0.7,
            lambda: f"<figure><img>{self._tagged('figcaption', 10, 120)}</figure>": 0.5,
            lambda: self._part(
                self.random.choice(["advert", "sidebar", "form", "hidden", "notice"]),
                True,
            ): 3,
            lambda: self._box(None, self._links(70), False): 0.4,
            lambda: self._box("advert", self._words(10, 120), False): 1.5
            * paragraph_template.startswith("<p>"),
        }
        return self.random.choices(
            list(renderer_weights), list(renderer_weights.values())
        )[0]()

    def _article(self) -> str:
        paragraph_template = self.random.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<br>"], [8, 1, 1]
        )[0]
        sizes = [(60, 2), (400, 4), (900, 10), (1500, 16), (4000, 8)]
        max_chars, max_blocks = self.random.choice(
            sizes if self.name_share else sizes[1:]
        )

        def render_blocks() -> str:
            first_paragraph = paragraph_template.format(self._words(8, max_chars))
            return first_paragraph + self._some(
                0, max_blocks, lambda: self._block(paragraph_template, max_chars)
            )

        body = (
            self._maybe(
                0.15,
                lambda: self._some(
                    2, 4, lambda: f"<section>{render_blocks()}</section>"
                ),
            )
            or render_blocks()
        )
        class_name = "body" if self.name_share else "y"
        body = (
            self._maybe(0.3, lambda: f'<div class="{class_name}">{body}</div>') or body
        )
        title = self._maybe(0.9, lambda: self._tagged("h1 h1 h1 h1 h2", 4, 90))
        title = self._maybe(0.2, lambda: self._box("header", title)) or title
        trailing_boilerplate = self._parts(
            True, social=0.2, footer=0.15, sidebar=0.1, comments=0.15, form=0.05
        )
        return (
            self._parts(True, menu=0.1, advert=0.05)
            + title
            + body
            + trailing_boilerplate
        )

    def page(self) -> str:
        """Render a random page. A few have the article directly in the body, or contain only a text fragment."""

        def render_bare_article() -> str:
            return (
                self._parts(True, menu=0.5, header=0.3)
                + self._article()
                + self._parts(True, footer=0.5)
            )

        def render_fragment() -> str:
            return "<div>" * self.random.randrange(20) + self._some(
                1, 6, lambda: self._tagged("p", 10, 1500)
            )

        renderer_weights = {
            self._framed: 88,
            render_bare_article: 6,
            render_fragment: 3,
            lambda: self._tagged("p span span div", 3, 4000): 3,
        }
        return f'<body {LABEL_ATTRIBUTE}="1">{self.random.choices(list(renderer_weights), list(renderer_weights.values()))[0]()}'

    def _wrapped(self, inner_html: str) -> str:
        """Randomly wrap the HTML in a container, which may have a misleading class name like "with-sidebar"."""
        cue = self.random.choices(
            [None, "content", "sidebar"], [10, 6, self.tag_share == 0]
        )[0]
        return self._maybe(0.5, lambda: self._box(cue, inner_html)) or inner_html

    def _framed(self) -> str:
        """Render a full page layout. Pages that identify every section by tag or class sometimes omit the article."""
        content = self._maybe(
            0.93 if self.name_share == 1 else 1,
            lambda: self._box("content", self._article()),
        )
        content = self._wrapped(
            content + self._parts(advert=0.2, comments=0.5, form=0.1)
        )
        columns = [content, self._parts(sidebar=0.7, advert=0.2)][
            :: self.random.choice([1, 1, -1])
        ]
        layout = self.random.choices(
            ["{}{}", "<table><tr><td>{}</td><td>{}</td></tr></table>"], [6, 1]
        )[0]
        content = self._wrapped(layout.format(*columns))
        header = self._parts(
            notice=0.3, header=0.7, menu=0.7, advert=0.4
        ) + self._parts(True, hidden=0.1)
        page = header + content + self._parts(form=0.15, footer=0.9, notice=0.15)
        return (
            self._maybe(
                0.3,
                lambda: self._box(self.random.choices([None, "form"], [8, 1])[0], page),
            )
            or page
        )


def generate_pages(
    spark: SparkSession, count: int = 2000, first_seed: int = 0
) -> DataFrame:
    """Generate `count` annotated pages, one per seed, in an `html` column."""

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "html": [
                        _PageBuilder(seed).page() for seed in batch["id"].to_pylist()
                    ]
                }
            )

    seeds = spark.range(first_seed, first_seed + count, numPartitions=count // 250 + 1)
    return seeds.mapInArrow(render_batches, "html string")
