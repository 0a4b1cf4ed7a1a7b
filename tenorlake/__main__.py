from tenorlake.cli import main

main()
