"""Replace the summary and experience bullets in a Markdown CV."""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import is_non_empty, strip

_BLANK_LINE_PATTERN = r"\n\p{IsWhite_Space}*?(?:\n|\z)"


class SectionMarkers(NamedTuple):
    """Line prefixes that delimit the summary and experience sections."""

    summary: str
    summary_end: str
    experience: str
    experience_end: str


# Section headings in the master CV.
CV_MARKERS = SectionMarkers(
    summary="## Profile Summary",
    summary_end="## Technical Skills",
    experience="### **Data Engineer & BI Developer** |",
    experience_end="### **BI Developer & Data Analyst** |",
)


def replace_sections(
    document: Column,
    summary: Column,
    bullets: Column,
    markers: SectionMarkers = CV_MARKERS,
) -> Column:
    """Replace each summary section's body with ``summary`` and each experience's with ``bullets``.

    The document is split before every marker line and each section is rewritten separately. Content
    between a heading and the next marker is dropped, except for the date line directly after an
    experience heading. A rewritten section that contained any blank line ends with one.
    """
    sections = F.split(document, rf"\n(?={'|'.join(map(re.escape, markers))})")
    bullet_lines = F.transform(bullets, lambda bullet: F.concat(F.lit("* "), bullet))

    def rewrite_section(section: Column, next_section: Column) -> Column:
        heading = F.substring_index(section, "\n", 1)
        dated_heading = F.slice(
            F.split(F.concat_ws("\n", section, next_section), "\n", 3), 1, 2
        )

        def join_lines(lines: Column) -> Column:
            needs_blank = section.rlike(_BLANK_LINE_PATTERN) & is_non_empty(
                strip(F.element_at(lines, -1))
            )
            return F.concat_ws("\n", lines, F.when(needs_blank, ""))

        experience = F.concat(dated_heading, bullet_lines)
        return (
            F.when(
                section.startswith(markers.summary),
                join_lines(F.array(heading, summary)),
            )
            .when(section.startswith(markers.experience), join_lines(experience))
            .otherwise(section)
        )

    next_sections = F.slice(sections, 2, F.array_size(sections))
    return F.array_join(F.zip_with(sections, next_sections, rewrite_section), "\n")
