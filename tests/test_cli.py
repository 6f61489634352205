import inspect

import pytest
from tracktill import cli


def run(spark, *args):
    return cli.run(spark, cli.build_parser().parse_args(args))


def test_all_commands_have_help_text():
    assert all(map(inspect.getdoc, cli.discover_commands().values()))
    assert "store_report_run" in cli.build_parser().format_help()
