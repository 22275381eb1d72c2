from hitledger.cli import main

main()
