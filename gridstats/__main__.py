from gridstats.cli import main

main()
