"""Tests for the command-line interface to the dashboard queries."""

import pytest
from undertone.cli import build_parser, discover_commands, main
from undertone.commands import dashboard


def test_help_lists_every_command():
    help_words = build_parser().format_help().split()
    assert all(name in help_words for name in discover_commands())


def test_as_of_timestamp_requires_utc_offset(small_site_dir, capsys):
    with pytest.raises(SystemExit):
        main(["comment_display_times", small_site_dir, "--as-of", "2025-06-30T12:00"])
    assert "offset" in capsys.readouterr().err
