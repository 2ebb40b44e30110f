from courtmart.cli import main

main()
