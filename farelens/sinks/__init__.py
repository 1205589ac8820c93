"""Writers for the saved text reports."""

from farelens.sinks.text import write_lines, write_list_report, write_pairs, write_summary_report

__all__ = ["write_lines", "write_list_report", "write_pairs", "write_summary_report"]
