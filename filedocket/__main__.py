"""Run ``python -m filedocket --help`` for the list of jobs."""

from filedocket.cli import main

if __name__ == "__main__":
    main()
