from orbitherm.cli import main

main()
