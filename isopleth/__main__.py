from isopleth.cli import main

main()
