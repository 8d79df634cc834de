import sys

from tallyhouse.cli import main
from tallyhouse.llm import jobs

sys.exit(main(modules=[jobs]))
