from isopleth.llm.cli import main

main()
