from leanseason.cli import main

main()
