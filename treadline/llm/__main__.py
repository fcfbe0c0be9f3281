"""The corpus jobs on the command line: ``python -m treadline.llm <job> <data_dir> [options]``."""

from treadline.catalog import jobs
from treadline.cli import main

if __name__ == "__main__":
    main(commands=jobs("llm").values())
