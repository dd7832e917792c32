from lmfeed.cli import main

main()
