from tripstrata.cli import main

main()
