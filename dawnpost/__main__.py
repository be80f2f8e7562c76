from dawnpost.cli import main

main()
