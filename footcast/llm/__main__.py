"""The command line: ``python -m footcast.llm QUERY --data-dir DIR --output-path PATH``."""

import argparse
from collections.abc import Sequence

from footcast.llm import queries
from footcast.session import build_session
from footcast.sources.storage import require_no_path_overlap
from footcast.sources.tables import table_path, write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query on a data folder, and store its whole result as Parquet."""
    parser = argparse.ArgumentParser("footcast.llm", description=main.__doc__)
    parser.add_argument("query", choices=queries.__all__)
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--output-path", required=True)
    options = parser.parse_args(argv)
    spark = build_session()
    input_paths = [table_path(options.data_dir, name) for name in queries.CORPUS_TABLES]
    require_no_path_overlap(spark, options.output_path, *input_paths)
    write_table(
        getattr(queries, options.query)(spark, options.data_dir), options.output_path
    )


if __name__ == "__main__":
    main()
