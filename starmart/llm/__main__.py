import sys

from starmart.llm.commands import main

sys.exit(main())
